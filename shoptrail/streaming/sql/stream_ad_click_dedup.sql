SELECT DISTINCT ms, area, city, userid, adid, click_date FROM clicks

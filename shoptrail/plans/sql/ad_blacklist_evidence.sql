WITH offended AS (
    SELECT click_date, adid, userid, count(*) AS clicked FROM clicks
    GROUP BY ALL HAVING clicked >= 100
)
SELECT userid, count(ad_blacklist.userid) > 0 AS preexisting, count(clicked) AS offences,
    min(click_date) AS first_date, first(adid ORDER BY click_date, adid) AS first_adid,
    max(clicked) AS peak_clicks
FROM ad_blacklist FULL JOIN offended USING (userid)
GROUP BY ALL

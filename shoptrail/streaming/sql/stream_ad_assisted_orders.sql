SELECT DISTINCT user_id, action_time, adid, ms AS click_ms, sec * 1000 - ms AS lag_ms
FROM (SELECT DISTINCT user_id, action_time, sec FROM actions WHERE kind = 'order')
JOIN clicks ON userid = user_id::VARCHAR AND sec * 1000 - ms BETWEEN 0 AND 3600000

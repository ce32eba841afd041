SELECT user_id, action_time, first(adid ORDER BY ms DESC, adid) AS adid, max(ms) AS click_ms
FROM (
    SELECT DISTINCT user_id, action_time, sec * 1000 AS order_ms
    FROM actions WHERE kind = 'order' AND user_id IS NOT NULL AND ts IS NOT NULL
)
LEFT JOIN clicks ON userid = user_id::VARCHAR AND ms BETWEEN order_ms - 86400000 AND order_ms
GROUP BY ALL

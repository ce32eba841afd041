SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
    max(sec) - min(sec) AS duration_s, count(*) AS actions,
    count(DISTINCT user_id) AS users, count(DISTINCT page_id) AS pages, count(keyword) AS searches,
    count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders,
    count(*) FILTER (kind = 'pay') AS pays
FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL

WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS seen_on,
        min(ts::DATE) OVER (PARTITION BY user_id) AS first_on
    FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT today::VARCHAR AS activity_date, count(*) FILTER (seen_on = today) AS active_users,
    count(*) FILTER (first_on = today) AS new_users, count(DISTINCT user_id) AS users_7d
FROM (SELECT DISTINCT seen_on AS today FROM active)
JOIN active ON seen_on BETWEEN today - 6 AND today
GROUP BY today

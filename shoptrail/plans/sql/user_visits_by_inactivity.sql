SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
    count(*) AS actions, count(DISTINCT session_id) AS sessions
FROM (
    SELECT *,
        count(*) FILTER (pause IS NULL OR pause > 1800) OVER (PARTITION BY user_id ORDER BY sec)
            AS visit_no
    FROM (
        SELECT *, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS pause
        FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
    )
)
GROUP BY ALL

WITH active AS (
    SELECT *, min(monday) OVER (PARTITION BY user_id) AS cohort
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS monday
        FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
    )
)
SELECT cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INT AS week_no, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM active
JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL)
    USING (cohort)
GROUP BY cohort, monday, cohort_users

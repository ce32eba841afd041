SELECT product_id, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (gap > 0) AS repeat_buyers, avg(gap) AS avg_days_between
FROM (
    SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY product_id, user_id ORDER BY paid_on) AS gap
    FROM (
        SELECT DISTINCT user_id, ts::DATE AS paid_on, unnest(paid_products) AS product_id
        FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
    )
)
GROUP BY product_id

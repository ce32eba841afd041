SELECT user_id, (max(last_on) OVER () - last_on)::INT AS recency_days, payments,
    volume AS paid_products,
    (1 + 5 * (rank() OVER (ORDER BY last_on) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY volume) - 1) // count(*) OVER ())::INT AS volume_score
FROM (
    SELECT user_id, max(ts)::DATE AS last_on, count(*) AS payments,
        sum(len(paid_products))::BIGINT AS volume
    FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL AND len(paid_products) > 0
    GROUP BY ALL
)

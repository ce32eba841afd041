WITH counts AS (
    SELECT product_id, count(*) FILTER (metric = 'click') AS clicked,
        count(*) FILTER (metric = 'order') AS ordered, count(*) FILTER (metric = 'pay') AS paid
    FROM (
        SELECT click_product_id AS product_id, 'click' AS metric
        FROM actions WHERE click_product_id <> -1
        UNION ALL SELECT unnest(ordered_products), 'order' FROM actions
        UNION ALL SELECT unnest(paid_products), 'pay' FROM actions
    )
    GROUP BY ALL
)
SELECT product_id, product_info.product_id IS NOT NULL AS in_catalogue, product_name,
    coalesce(clicked, 0) AS click_count, coalesce(ordered, 0) AS order_count,
    coalesce(paid, 0) AS pay_count, paid / nullif(ordered, 0) AS pay_rate
FROM product_info FULL JOIN counts USING (product_id)

SELECT DISTINCT session_id, action_time AS order_time, product_id
FROM (SELECT *, unnest(ordered_products) AS product_id FROM actions) AS ordered
WHERE session_id IS NOT NULL AND ts IS NOT NULL AND NOT EXISTS (
    FROM (SELECT session_id, sec, unnest(paid_products) AS product_id FROM actions) AS paid
    WHERE paid.session_id = ordered.session_id AND paid.product_id = ordered.product_id
        AND paid.sec - ordered.sec BETWEEN 0 AND 1800
)

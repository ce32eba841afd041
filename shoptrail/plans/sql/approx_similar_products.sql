WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS sessions
    FROM (
        SELECT DISTINCT session_id, click_product_id AS product
        FROM actions WHERE session_id IS NOT NULL AND click_product_id <> -1
    )
    QUALIFY sessions >= 10
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_sessions,
    count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.session_id = b.session_id AND a.product < b.product
GROUP BY a.product, b.product, a.sessions, b.sessions
HAVING 5 * count(*) >= a.sessions + b.sessions - count(*)

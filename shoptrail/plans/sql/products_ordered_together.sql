WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders
    FROM (
        SELECT basket, total, unnest(products) AS product
        FROM (
            SELECT row_number() OVER () AS basket, count(*) OVER () AS total,
                list_distinct(ordered_products) AS products
            FROM actions WHERE len(ordered_products) > 0
        )
    )
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
    baskets / a.holders AS confidence_ab, baskets / b.holders AS confidence_ba,
    confidence_ab / (b.holders / a.total) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.holders, b.holders, a.total HAVING baskets >= 3

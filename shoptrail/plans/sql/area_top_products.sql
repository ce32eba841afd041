WITH ranked AS (
    SELECT area,
        row_number() OVER (PARTITION BY area ORDER BY sum(clicked) DESC, product_id)::INT AS rank,
        product_id, sum(clicked)::BIGINT AS click_count,
        first(city_name ORDER BY clicked DESC, city_id) AS top_city,
        max(clicked) / sum(clicked) AS top_city_share
    FROM (
        SELECT area, city_id, city_name, click_product_id AS product_id, count(*) AS clicked
        FROM actions JOIN city_info USING (city_id) WHERE click_product_id <> -1 GROUP BY ALL
    )
    GROUP BY area, product_id
)
SELECT area, rank, product_id, product_name, click_count, top_city, top_city_share
FROM ranked LEFT JOIN product_info USING (product_id) WHERE rank <= 3

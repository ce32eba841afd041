SELECT ['area_seller', 'area', 'seller', 'all'][grouping(area, seller) + 1] AS level, area, seller,
    count(*) AS paid_products, count(DISTINCT user_id) AS buyers
FROM (
    SELECT user_id, coalesce(area, 'unknown') AS area,
        coalesce(
            nullif(lower(regexp_replace(extend_info, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''),
            'unknown') AS seller
    FROM (SELECT user_id, city_id, unnest(paid_products) AS product_id FROM actions)
    LEFT JOIN city_info USING (city_id) LEFT JOIN product_info USING (product_id)
)
GROUP BY CUBE (area, seller) HAVING count(*) > 0

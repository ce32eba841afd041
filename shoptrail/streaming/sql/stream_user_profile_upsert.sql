SELECT user_id, first_time, last_time, actions, last_city_id, area AS last_area, last_product_id
FROM (
    SELECT user_id, min(action_time) AS first_time, max(action_time) AS last_time,
        count(*) AS actions,
        last(city_id ORDER BY sec, city_id) FILTER (city_id IS NOT NULL) AS last_city_id,
        last(click_product_id ORDER BY sec, click_product_id) FILTER (click_product_id <> -1)
            AS last_product_id
    FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
)
LEFT JOIN city_info ON city_id = last_city_id

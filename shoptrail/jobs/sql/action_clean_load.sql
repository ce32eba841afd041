SELECT strftime(ts, '%Y-%m-%d') AS date, user_id, session_id, page_id, action_time, search_keyword,
    coalesce(click_category_id, -1) AS click_category_id,
    coalesce(click_product_id, -1) AS click_product_id,
    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
    count(*) AS copies
FROM page_views GROUP BY ALL

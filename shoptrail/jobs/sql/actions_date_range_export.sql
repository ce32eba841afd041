SELECT * EXCLUDE (lists, city_id), lists[1] AS order_category_ids, lists[2] AS order_product_ids,
    lists[3] AS pay_category_ids, lists[4] AS pay_product_ids, city_id
FROM (
    SELECT date, user_id, session_id, page_id, ts AS action_ts, search_keyword,
        nullif(click_category_id, -1) AS click_category_id,
        nullif(click_product_id, -1) AS click_product_id,
        [CASE WHEN regexp_matches(ids, '[^\x00-\x20]') THEN regexp_extract_all(ids, '[^,]+') END
            FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
        ] AS lists,
        city_id
    FROM actions WHERE date BETWEEN '2024-02-12' AND '2024-03-10'
)

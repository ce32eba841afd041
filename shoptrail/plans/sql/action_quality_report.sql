SELECT rule, bad_rows, total_rows FROM (UNPIVOT (
    SELECT count(*) AS total_rows,
        count(*) FILTER (session_id IS NULL OR page_id IS NULL) AS missing_key,
        count(*) FILTER (ts IS NULL) AS bad_time,
        count(*) FILTER (ts IS NOT NULL AND date IS DISTINCT FROM strftime(ts, '%Y-%m-%d'))
            AS date_mismatch,
        count(*) FILTER (list_sum([
            click_category_id <> -1,
            regexp_matches(order_category_ids, '[^\x00-\x20]'),
            regexp_matches(pay_category_ids, '[^\x00-\x20]')
        ]::INT[]) >= 2) AS mixed_kinds,
        count(*) FILTER (list_bool_or([
            regexp_matches(ids, '[^\x00-\x20]')
                AND NOT regexp_full_match(ids, '[0-9]{1,18}(,[0-9]{1,18})*')
            FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
        ])) AS bad_list,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(city_id) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(nullif(click_product_id, -1))
            FILTER (click_product_id NOT IN (SELECT product_id FROM product_info))
            AS unknown_product,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
    FROM actions
) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE bad_rows)

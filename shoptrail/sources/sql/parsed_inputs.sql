-- The parsed inputs on which all definitions build.
WITH actions AS (
    SELECT *,
        CASE WHEN action_time NOT LIKE '0000%'
            AND strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                = action_time
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        epoch(ts)::BIGINT AS sec,
        CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN regexp_matches(order_category_ids, '[^\x00-\x20]') THEN 'order'
            WHEN regexp_matches(pay_category_ids, '[^\x00-\x20]') THEN 'pay' END AS kind,
        nullif(lower(regexp_replace(search_keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '')
            AS keyword,
        [item::BIGINT FOR item IN string_split(order_product_ids, ',')
            IF regexp_full_match(item, '[0-9]{1,18}')] AS ordered_products,
        [item::BIGINT FOR item IN string_split(pay_product_ids, ',')
            IF regexp_full_match(item, '[0-9]{1,18}')] AS paid_products
    FROM user_visit_action
), category_events AS (
    SELECT * EXCLUDE (items), unnest(items) AS category_id, generate_subscripts(items, 1) AS item_no
    FROM (
        SELECT *, [item FOR item IN string_split(CASE kind
            WHEN 'click' THEN click_category_id::VARCHAR
            WHEN 'order' THEN order_category_ids
            WHEN 'pay' THEN pay_category_ids END, ',') IF item <> ''] AS items
        FROM actions
    )
), page_views AS (
    SELECT *,
        row_number() OVER in_session AS step_no,
        lag(page_id) OVER in_session AS previous_page,
        lead(page_id) OVER in_session AS next_page,
        (lead(sec) OVER in_session - sec) * 1000 AS dwell_ms
    FROM actions
    WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY sec, page_id)
), clicks AS (
    SELECT log_shard, log_offset, arrival_ms,
        try_cast(fields[1] AS BIGINT) AS ms,
        strftime(epoch_ms(least(ms, 9999999999999)), '%Y-%m-%d') AS click_date,
        fields[2] AS area, fields[3] AS city, fields[4] AS userid, fields[5] AS adid,
        len(fields) - 5 AS extra_fields
    FROM (SELECT *, string_split(value, ' ') AS fields FROM ad_click_log)
    WHERE len(fields) >= 5 AND regexp_full_match(fields[1], '[0-9]{1,13}')
), conditions AS (
    SELECT condition_id, texts[1] AS start_date, texts[2] AS end_date, texts[3] AS flow
    FROM (
        SELECT condition_id, [
            CASE WHEN json_type(doc, key) = 'VARCHAR'
                AND regexp_matches(json_extract_string(doc, key), '[^\x00-\x20]')
                THEN json_extract_string(doc, key) END
            FOR key IN ['$.startDate', '$.endData', '$.targetPageFlow']] AS texts
        FROM (
            SELECT condition_id, CASE WHEN json_valid(params_json) THEN params_json END AS doc
            FROM job_conditions
        )
        WHERE json_type(doc) = 'OBJECT'
    )
)

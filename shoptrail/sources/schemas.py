"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "user_visit_action": """
        date string, user_id bigint, session_id string, page_id bigint, action_time string,
        search_keyword string, click_category_id bigint, click_product_id bigint,
        order_category_ids string, order_product_ids string,
        pay_category_ids string, pay_product_ids string, city_id bigint
    """,
    "ad_click_log": "log_shard bigint, log_offset bigint, arrival_ms bigint, value string",
    "user_info": """
        user_id bigint, username string, name string, age int, professional string, gender string
    """,
    "product_info": "product_id bigint, product_name string, extend_info string",
    "city_info": "city_id bigint, city_name string, area string",
    "job_conditions": "condition_id bigint, params_json string",
    "ad_blacklist": "userid string",
    "stored_user_counts": "click_date string, adid string, userid string, total bigint",
    "stored_traffic_counts": """
        click_date string, area string, city string, adid string, total bigint
    """,
    "ad_fraud_labels": "userid string, is_fraud int",
}

SELECT date, user_id, session_id, action_time, kind AS metric, category_id, item_no::INT AS item_no
FROM category_events

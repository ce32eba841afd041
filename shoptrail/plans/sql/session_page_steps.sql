SELECT session_id, step_no, page_id, action_time, previous_page, next_page, dwell_ms FROM page_views

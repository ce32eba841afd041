SELECT category_id, count(*) AS click_sessions, count(*) FILTER (ordered) AS order_sessions,
    count(*) FILTER (ordered AND paid) AS pay_sessions,
    order_sessions / click_sessions AS order_rate,
    pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM (
    SELECT category_id, session_id, bool_or(kind = 'click') AS clicked,
        bool_or(kind = 'order') AS ordered, bool_or(kind = 'pay') AS paid
    FROM category_events WHERE session_id IS NOT NULL GROUP BY ALL
)
WHERE clicked GROUP BY category_id

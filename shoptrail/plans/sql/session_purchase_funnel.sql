SELECT start_date, count(*) AS sessions,
    count(searched_at) AS searched, count(clicked_at) AS clicked,
    count(ordered_at) AS ordered, count(paid_at) AS paid
FROM (
    SELECT start_date, searched_at,
        list_min([at_sec FOR at_sec IN click_secs IF at_sec >= searched_at]) AS clicked_at,
        list_min([at_sec FOR at_sec IN order_secs IF at_sec >= clicked_at]) AS ordered_at,
        list_min([at_sec FOR at_sec IN pay_secs IF at_sec >= ordered_at]) AS paid_at
    FROM (
        SELECT min(action_time)[:10] AS start_date,
            min(sec) FILTER (keyword IS NOT NULL) AS searched_at,
            list(sec) FILTER (kind = 'click') AS click_secs,
            list(sec) FILTER (kind = 'order') AS order_secs,
            list(sec) FILTER (kind = 'pay') AS pay_secs
        FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
    )
)
GROUP BY ALL

SELECT action_hour,
    row_number() OVER (
        PARTITION BY action_hour
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (action_hour)
FROM (
    SELECT action_time[:13] AS action_hour, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events WHERE ts IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3

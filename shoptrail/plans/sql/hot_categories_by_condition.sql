SELECT condition_id,
    row_number() OVER (
        PARTITION BY condition_id
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (condition_id)
FROM (
    SELECT condition_id, category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events JOIN conditions
        ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
    GROUP BY ALL
)
QUALIFY rank <= 10

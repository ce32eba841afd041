-- Without task_id, which is new with each run.
SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
    ::INT AS rank, *
FROM (
    SELECT category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_events GROUP BY ALL
)
QUALIFY rank <= 10

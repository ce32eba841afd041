-- The table once all actions have been loaded, however they were split into loads.
SELECT date, category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM category_events WHERE date IS NOT NULL GROUP BY ALL

-- Without task_id, which is new with each run.
WITH hot AS (
    SELECT category_id FROM category_events GROUP BY category_id
    ORDER BY count(*) FILTER (kind = 'click') DESC, count(*) FILTER (kind = 'order') DESC,
        count(*) FILTER (kind = 'pay') DESC, category_id
    LIMIT 10
)
SELECT category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS rank,
    session_id, count(*) AS click_count
FROM category_events SEMI JOIN hot USING (category_id)
WHERE kind = 'click' AND session_id IS NOT NULL
GROUP BY category_id, session_id
QUALIFY rank <= 10

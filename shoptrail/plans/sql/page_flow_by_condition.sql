WITH in_range AS (
    SELECT condition_id, flow, session_id, action_time, page_id
    FROM actions JOIN conditions
        ON (start_date IS NULL OR date >= start_date) AND (end_date IS NULL OR date <= end_date)
), hop_counts AS (
    SELECT condition_id, from_page, to_page, count(*) AS hops
    FROM (
        SELECT condition_id, flow, page_id AS from_page,
            lead(page_id) OVER (PARTITION BY condition_id, session_id ORDER BY action_time, page_id)
                AS to_page
        FROM in_range
        WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
    )
    WHERE contains(',' || flow || ',', ',' || from_page || ',' || to_page || ',')
    GROUP BY ALL
)
SELECT *, hops / views AS conversion_rate
FROM hop_counts
JOIN (SELECT condition_id, page_id AS from_page, count(*) AS views FROM in_range GROUP BY ALL)
    USING (condition_id, from_page)

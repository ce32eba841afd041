SELECT from_page || '-' || to_page AS page_flow, from_page, to_page, count(*) AS hops,
    (SELECT count(*) FROM actions WHERE page_id = from_page) AS views,
    count(*) / (SELECT count(*) FROM actions WHERE page_id = from_page) AS conversion_rate
FROM (
    SELECT page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM actions WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL
)
WHERE from_page BETWEEN 1 AND 6 AND to_page - 1 = from_page
GROUP BY from_page, to_page

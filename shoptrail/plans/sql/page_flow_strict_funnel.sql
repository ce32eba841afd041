WITH trails AS (
    SELECT ',' || string_agg(page_id, ',' ORDER BY step_no) || ',' AS trail
    FROM page_views WHERE page_id IS DISTINCT FROM previous_page GROUP BY session_id
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY depth), 0) AS step_rate
FROM (
    SELECT page::INT AS depth, page AS page_id,
        (SELECT count(*) FROM trails WHERE contains(trail, left(',1,2,3,4,5,6,7,', 2 * page + 1)))
            AS sessions
    FROM range(1, 8) AS flow(page)
)

WITH paths AS (
    SELECT array_to_string(list(page_id ORDER BY step_no)[-3:], '>') AS path
    FROM (
        SELECT *, min(sec) FILTER (kind = 'order') OVER (PARTITION BY session_id) AS first_order
        FROM page_views
    )
    WHERE sec < first_order GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank, path, count(*) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY path
QUALIFY rank <= 50

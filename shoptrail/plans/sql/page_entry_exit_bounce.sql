SELECT page_id, count(*) AS views, count(*) FILTER (step_no = 1) AS entries,
    count(*) FILTER (next_page IS NULL) AS exits,
    count(*) FILTER (step_no = 1 AND pages = 1) AS bounces,
    exits / views AS exit_rate, bounces / nullif(entries, 0) AS bounce_rate
FROM (SELECT *, count(DISTINCT page_id) OVER (PARTITION BY session_id) AS pages FROM page_views)
GROUP BY page_id

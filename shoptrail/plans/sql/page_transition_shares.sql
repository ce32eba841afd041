SELECT page_id AS from_page, next_page AS to_page, count(*) AS hops,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM page_views WHERE next_page IS NOT NULL GROUP BY page_id, next_page

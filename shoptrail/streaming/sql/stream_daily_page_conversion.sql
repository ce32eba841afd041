SELECT action_time[:10] AS view_date, page_id AS from_page, page_id + 1 AS to_page,
    count(*) AS views, count(*) FILTER (next_page = page_id + 1) AS hops,
    hops / views AS conversion_rate
FROM page_views WHERE page_id BETWEEN 1 AND 6 GROUP BY view_date, page_id

SELECT page_id, count(*) AS dwell_count, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM page_views WHERE dwell_ms IS NOT NULL GROUP BY ALL

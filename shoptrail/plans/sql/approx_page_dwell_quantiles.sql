SELECT page_id, len(dwells) AS dwell_count,
    dwells[(50 * dwell_count + 99) // 100] AS p50_ms,
    dwells[(90 * dwell_count + 99) // 100] AS p90_ms,
    dwells[(99 * dwell_count + 99) // 100] AS p99_ms
FROM (
    SELECT page_id, list(dwell_ms ORDER BY dwell_ms) AS dwells
    FROM page_views WHERE dwell_ms IS NOT NULL GROUP BY ALL
)

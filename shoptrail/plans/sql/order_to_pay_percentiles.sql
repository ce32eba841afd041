WITH waited AS (
    SELECT city_id, sec - max(sec) FILTER (kind = 'order') OVER so_far AS wait_s, kind
    FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY session_id ORDER BY sec)
)
SELECT area, len(waits) AS pays, waits[(50 * pays + 99) // 100] AS p50_s,
    waits[(90 * pays + 99) // 100] AS p90_s, waits[(99 * pays + 99) // 100] AS p99_s,
    waits[pays] AS max_s
FROM (
    SELECT coalesce(area, 'unknown') AS area, list(wait_s ORDER BY wait_s) AS waits
    FROM waited LEFT JOIN city_info USING (city_id)
    WHERE kind = 'pay' AND wait_s IS NOT NULL GROUP BY ALL
)

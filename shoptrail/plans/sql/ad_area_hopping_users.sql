SELECT userid, count(*) FILTER (jumped) AS jumps, min(took) FILTER (jumped) AS fastest_jump_ms,
    count(DISTINCT area) AS areas, count(*) AS click_count
FROM (
    SELECT userid, area, ms - lag(ms) OVER in_time AS took,
        area <> lag(area) OVER in_time AND took <= 600000 AS jumped
    FROM clicks WINDOW in_time AS (PARTITION BY userid ORDER BY ms, area)
)
GROUP BY userid HAVING jumps >= 3

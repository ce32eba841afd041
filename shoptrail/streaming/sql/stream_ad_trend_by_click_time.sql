SELECT window_start_ms, adid, count(*) AS click_count, count(DISTINCT userid) AS users
FROM (SELECT *, (ms // 1200000 - unnest([0, 1, 2])) * 1200000 AS window_start_ms FROM clicks)
GROUP BY ALL

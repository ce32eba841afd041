SELECT hour_start_ms, adid,
    count(*) FILTER (arrival_ms < hour_start_ms + 4200000) AS on_time_clicks,
    count(*) FILTER (arrival_ms >= hour_start_ms + 4200000) AS late_clicks
FROM (SELECT *, ms - ms % 3600000 AS hour_start_ms FROM clicks)
GROUP BY hour_start_ms, adid

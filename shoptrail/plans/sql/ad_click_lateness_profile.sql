SELECT click_date, area, count(*) AS click_count, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 5000) AS over_5s, count(*) FILTER (delay > 60000) AS over_1m,
    count(*) FILTER (delay > 3600000) AS over_1h, count(*) FILTER (delay > 86400000) AS over_1d,
    max(delay) AS max_delay_ms
FROM (SELECT *, arrival_ms - ms AS delay FROM clicks)
GROUP BY ALL

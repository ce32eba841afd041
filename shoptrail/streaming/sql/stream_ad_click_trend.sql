SELECT window_start_ms, strftime(epoch_ms(ms - ms % 10000), '%Y-%m-%d %H:%M:%S') AS bucket,
    count(*) AS click_count
FROM (SELECT ms, (arrival_ms // 20000 - unnest([0, 1, 2])) * 20000 AS window_start_ms FROM clicks)
GROUP BY ALL

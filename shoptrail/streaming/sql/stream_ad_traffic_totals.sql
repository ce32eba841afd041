SELECT click_date, area, city, adid, sum(total)::BIGINT AS total
FROM (
    SELECT click_date, area, city, adid, total FROM stored_traffic_counts
    UNION ALL SELECT click_date, area, city, adid, 1 FROM clicks
)
GROUP BY ALL

SELECT click_date, area,
    row_number() OVER (PARTITION BY click_date, area ORDER BY sum(clicked) DESC, adid)::INT AS rank,
    adid, sum(clicked)::BIGINT AS total, count(DISTINCT city) AS cities
FROM (
    SELECT click_date, area, city, adid, total AS clicked FROM stored_traffic_counts
    UNION ALL SELECT click_date, area, city, adid, 1 FROM clicks
)
GROUP BY click_date, area, adid
QUALIFY rank <= 3

SELECT adid, hour_start_ms, sum(clicked)::BIGINT AS click_count,
    coalesce(sum(sum(clicked)) OVER day_before, 0)::BIGINT AS previous_24h,
    count(*) AS users, max(clicked) AS top_user_clicks
FROM (
    SELECT adid, ms - ms % 3600000 AS hour_start_ms, userid, count(*) AS clicked
    FROM clicks GROUP BY ALL
)
GROUP BY adid, hour_start_ms
WINDOW day_before AS (
    PARTITION BY adid ORDER BY hour_start_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING
)
QUALIFY click_count >= 20 AND 24 * click_count >= 5 * previous_24h

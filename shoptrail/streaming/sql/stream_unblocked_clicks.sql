WITH last_periods AS (
    SELECT userid, min(arrival_ms) // 5000 AS last_period
    FROM (
        SELECT * FROM clicks
        QUALIFY row_number() OVER (PARTITION BY click_date, adid, userid ORDER BY arrival_ms) = 100
    )
    GROUP BY ALL
)
SELECT log_shard, log_offset, ms, area, city, userid, adid
FROM clicks ANTI JOIN ad_blacklist USING (userid) LEFT JOIN last_periods USING (userid)
WHERE last_period IS NULL OR arrival_ms // 5000 <= last_period

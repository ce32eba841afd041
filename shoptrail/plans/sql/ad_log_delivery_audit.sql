SELECT log_shard, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS deliveries, count(DISTINCT log_offset) AS records,
    deliveries - records AS redelivered, count(*) FILTER (gap > 0) AS gaps,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(log_offset - lag(log_offset) OVER in_shard - 1, 0) AS gap
    FROM ad_click_log WINDOW in_shard AS (PARTITION BY log_shard ORDER BY log_offset)
)
GROUP BY log_shard

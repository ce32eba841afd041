SELECT log_shard, log_offset, NULL::VARCHAR AS reject_reason,
    epoch_ms(ms) AS click_time, click_date,
    area, city, userid, adid, extra_fields::INT AS extra_fields
FROM clicks
UNION ALL BY NAME
SELECT log_shard, log_offset,
    CASE WHEN coalesce(value, '') = '' THEN 'empty'
        WHEN len(string_split(value, ' ')) < 5 THEN 'too_few_fields'
        WHEN NOT regexp_matches(value, '^[0-9]{1,13} ') THEN 'bad_timestamp' END AS reject_reason,
    value AS raw_line
FROM ad_click_log WHERE reject_reason IS NOT NULL

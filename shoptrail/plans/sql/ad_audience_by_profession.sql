WITH known AS (
    SELECT adid, userid,
        coalesce(
            nullif(lower(regexp_replace(professional, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''),
            'unknown') AS profession
    FROM clicks JOIN user_info ON userid = user_id::VARCHAR
), usual AS (
    SELECT profession, count(DISTINCT userid) / sum(count(DISTINCT userid)) OVER () AS usual_share
    FROM known GROUP BY profession
)
SELECT adid, profession, count(*) AS click_count, count(DISTINCT userid) AS users,
    users / sum(users) OVER (PARTITION BY adid) AS share, share / usual_share AS affinity
FROM known JOIN usual USING (profession) GROUP BY adid, profession, usual_share

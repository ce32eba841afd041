WITH touches AS MATERIALIZED (
    SELECT row_number() OVER () AS touch, * FROM clicks
    WHERE try_cast(userid AS BIGINT)::VARCHAR = userid
), shares AS (
    SELECT touch, 1 / count(*) OVER (PARTITION BY user_id, sec) AS share
    FROM (SELECT DISTINCT user_id, sec FROM actions WHERE kind = 'order')
    JOIN touches ON userid = user_id::VARCHAR AND sec * 1000 - ms BETWEEN 0 AND 86400000
)
SELECT adid, count(DISTINCT touch) AS click_count,
    count(DISTINCT touch) FILTER (share > 0) AS assisting_clicks,
    coalesce(sum(share), 0) AS order_credit
FROM touches LEFT JOIN shares USING (touch)
GROUP BY adid

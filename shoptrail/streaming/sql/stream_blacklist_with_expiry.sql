WITH offences AS (
    SELECT userid, ms FROM clicks
    QUALIFY row_number() OVER (PARTITION BY click_date, adid, userid ORDER BY ms) = 100
)
SELECT userid, min(ms) AS blocked_from_ms, max(ms) + 86400000 AS blocked_until_ms,
    count(*) AS offences
FROM (
    SELECT *, count(*) FILTER (pause > 86400000) OVER (PARTITION BY userid ORDER BY ms) AS period_no
    FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY userid ORDER BY ms) AS pause FROM offences)
)
GROUP BY userid, period_no

SELECT userid, max(rolling) AS peak_load, min(ms) FILTER (rolling >= 100) AS first_breach_ms,
    max(daily) >= 100 AS caught_by_daily_rule
FROM (
    SELECT userid, ms,
        count(*) OVER (PARTITION BY userid ORDER BY ms RANGE 86399999 PRECEDING) AS rolling,
        count(*) OVER (PARTITION BY userid, adid, click_date) AS daily
    FROM clicks
)
GROUP BY userid HAVING peak_load >= 100

SELECT userid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS click_count,
    count(DISTINCT adid) AS ads
FROM (
    SELECT *, count(*) FILTER (pause >= 30000) OVER (PARTITION BY userid ORDER BY ms) AS run_no
    FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY userid ORDER BY ms) AS pause FROM clicks)
)
GROUP BY userid, run_no HAVING count(*) >= 20

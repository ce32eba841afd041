SELECT keyword, count(*) AS searches, count(wait_s) AS answered,
    answered / searches AS click_through, avg(wait_s) AS avg_wait_s
FROM (
    SELECT keyword, min(sec) FILTER (kind = 'click') OVER soon_after - sec AS wait_s
    FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW soon_after AS (
        PARTITION BY session_id ORDER BY sec RANGE BETWEEN 1 FOLLOWING AND 120 FOLLOWING
    )
)
WHERE keyword IS NOT NULL GROUP BY keyword

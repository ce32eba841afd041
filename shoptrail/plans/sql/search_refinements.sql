WITH events AS (
    SELECT session_id, sec, keyword FROM actions WHERE keyword IS NOT NULL
    UNION SELECT session_id, sec, NULL FROM actions WHERE kind = 'click'
)
SELECT keyword, next_keyword, count(*) AS refinements, count(DISTINCT session_id) AS sessions
FROM (
    SELECT *, lead(keyword) OVER in_session AS next_keyword, lead(sec) OVER in_session - sec AS took
    FROM events WHERE session_id IS NOT NULL AND sec IS NOT NULL
    WINDOW in_session AS (PARTITION BY session_id ORDER BY sec, keyword NULLS LAST)
)
WHERE keyword <> next_keyword AND took BETWEEN 1 AND 120
GROUP BY ALL

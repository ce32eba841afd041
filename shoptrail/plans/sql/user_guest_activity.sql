WITH signed_in AS (
    SELECT session_id, sec, max(user_id) AS account FROM actions
    WHERE user_id IS NOT NULL AND sec IS NOT NULL GROUP BY ALL
)
SELECT account AS user_id, count(DISTINCT anonymous.session_id) AS sessions,
    count(*) AS guest_actions, count(*) FILTER (kind = 'order') AS guest_orders
FROM (SELECT * FROM actions WHERE user_id IS NULL AND sec IS NOT NULL) AS anonymous
ASOF JOIN signed_in
    ON anonymous.session_id = signed_in.session_id AND anonymous.sec <= signed_in.sec
GROUP BY account

WITH users AS (
    SELECT userid, coalesce(max(clicked), 0) AS peak, sum(clicked) AS clicked, is_fraud
    FROM (SELECT click_date, adid, userid, count(*) AS clicked FROM clicks GROUP BY ALL)
    FULL JOIN ad_fraud_labels USING (userid)
    GROUP BY ALL
)
SELECT threshold, count(*) FILTER (peak >= threshold) AS listed_users,
    coalesce(sum(clicked) FILTER (peak >= threshold), 0)::BIGINT AS listed_clicks,
    count(*) FILTER (peak >= threshold AND is_fraud = 1) AS confirmed_fraud,
    count(*) FILTER (peak >= threshold AND is_fraud = 0) AS confirmed_honest,
    count(*) FILTER (peak < threshold AND is_fraud = 1) AS missed_fraud
FROM (SELECT unnest([5, 10, 20, 50, 100, 200]) AS threshold) LEFT JOIN users ON true
GROUP BY threshold

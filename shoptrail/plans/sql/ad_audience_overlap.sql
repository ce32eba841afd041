WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY adid) AS users
    FROM (SELECT DISTINCT adid, userid FROM clicks)
)
SELECT a.adid AS ad_a, b.adid AS ad_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.userid = b.userid AND a.adid < b.adid
GROUP BY a.adid, b.adid, a.users, b.users HAVING count(*) >= 5

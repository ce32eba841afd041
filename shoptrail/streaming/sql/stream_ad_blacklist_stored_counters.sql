WITH counted AS (
    SELECT userid, coalesce(total, 0) + coalesce(clicked, 0) AS reached, clicked
    FROM stored_user_counts
    FULL JOIN (SELECT click_date, adid, userid, count(*) AS clicked FROM clicks GROUP BY ALL)
        USING (click_date, adid, userid)
), listed AS (
    SELECT userid FROM ad_blacklist
    UNION SELECT userid FROM counted WHERE clicked > 0 AND reached >= 100
)
SELECT userid, false AS blacklisted, count(*) AS counters, sum(reached)::BIGINT AS total
FROM counted ANTI JOIN listed USING (userid) GROUP BY userid
UNION ALL SELECT userid, true, NULL, NULL FROM listed

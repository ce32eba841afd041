SELECT userid, bool_or(preexisting) AS preexisting
FROM (
    SELECT userid, true AS preexisting FROM ad_blacklist
    UNION ALL
    SELECT userid, false FROM clicks GROUP BY click_date, adid, userid HAVING count(*) >= 100
)
GROUP BY ALL

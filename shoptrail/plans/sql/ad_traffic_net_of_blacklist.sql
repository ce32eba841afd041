WITH blocked AS (
    SELECT userid FROM ad_blacklist
    UNION SELECT userid FROM clicks GROUP BY click_date, adid, userid HAVING count(*) >= 100
)
SELECT click_date, adid, count(*) AS gross_clicks, count(*) FILTER (is_void) AS void_clicks,
    count(*) FILTER (NOT is_void) AS net_clicks,
    count(DISTINCT userid) FILTER (NOT is_void) AS net_users
FROM (SELECT *, userid IN (FROM blocked) AS is_void FROM clicks)
GROUP BY ALL

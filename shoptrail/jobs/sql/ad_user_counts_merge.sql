SELECT click_date, adid, userid, coalesce(clicked, 0) AS added, coalesce(total, 0) + added AS total,
    CASE WHEN stored.total IS NULL THEN 'inserted' WHEN added > 0 THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM stored_user_counts AS stored
FULL JOIN (SELECT click_date, adid, userid, count(*) AS clicked FROM clicks GROUP BY ALL)
    USING (click_date, adid, userid)

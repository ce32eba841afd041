SELECT click_date, area, 'top3_ads_per_day:' || click_date AS store_key,
    '{' || array_to_string(list(to_json(adid) || ':' || total ORDER BY total DESC, adid)[:3], ',')
        || '}' AS top_ads
FROM (SELECT click_date, area, adid, count(*) AS total FROM clicks GROUP BY ALL)
GROUP BY click_date, area

SELECT gender, age_band,
    row_number() OVER (PARTITION BY gender, age_band ORDER BY click_count DESC, category_id)::INT
        AS rank,
    category_id, click_count, users
FROM (
    SELECT
        coalesce(nullif(lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''),
            'unknown') AS gender,
        CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 ELSE -1 END AS age_band,
        click_category_id AS category_id, count(*) AS click_count, count(DISTINCT user_id) AS users
    FROM actions JOIN user_info USING (user_id)
    WHERE kind = 'click' GROUP BY ALL
)
QUALIFY rank <= 3

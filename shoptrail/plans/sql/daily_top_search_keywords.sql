SELECT date,
    row_number() OVER (PARTITION BY date ORDER BY count(DISTINCT session_id) DESC, keyword)::INT
        AS rank,
    keyword, count(DISTINCT session_id) AS sessions, count(*) AS searches
FROM actions WHERE date IS NOT NULL AND session_id IS NOT NULL AND keyword IS NOT NULL
GROUP BY date, keyword
QUALIFY rank <= 10

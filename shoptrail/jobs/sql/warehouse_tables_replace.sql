WITH described AS (
    SELECT 'user_visit_action' AS table_name, * FROM (UNPIVOT (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM user_visit_action) ON COLUMNS(*))
    UNION ALL SELECT 'user_info', * FROM (UNPIVOT (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM user_info) ON COLUMNS(*))
    UNION ALL SELECT 'product_info', * FROM (UNPIVOT (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM product_info) ON COLUMNS(*))
    UNION ALL SELECT 'city_info', * FROM (UNPIVOT (
        SELECT (typeof(any_value(COLUMNS(*))), count(*),
            count(COLUMNS(*)), count(DISTINCT COLUMNS(*)))
        FROM city_info) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
    CASE value[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END
        AS data_type,
    value[2] AS row_count, value[2] - value[3] AS null_count, value[4] AS distinct_count
FROM described

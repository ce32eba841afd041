WITH measured AS (
    UNPIVOT (
        SELECT max(sec) - min(sec) AS duration_s, count(*) AS actions
        FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id
    ) ON COLUMNS(*)
), bands AS (
    SELECT *, lead(band_start) OVER (PARTITION BY measure ORDER BY band_start) AS band_end
    FROM (
        SELECT 'duration_s' AS measure,
            unnest([0, 10, 30, 60, 180, 600, 1800])::BIGINT AS band_start
        UNION ALL SELECT 'actions', unnest([1, 2, 4, 7, 10, 30, 60])
    )
)
SELECT measure, band_start, count(value) AS sessions,
    count(value) / nullif(sum(count(value)) OVER (PARTITION BY measure), 0) AS share
FROM bands LEFT JOIN measured
    ON name = measure AND value >= band_start AND (band_end IS NULL OR value < band_end)
GROUP BY measure, band_start

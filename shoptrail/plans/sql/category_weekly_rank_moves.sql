WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY monday ORDER BY click_count DESC)::INT AS rank
    FROM (
        SELECT date_trunc('week', ts)::DATE AS monday, click_category_id AS category_id,
            count(*) AS click_count
        FROM actions WHERE kind = 'click' AND ts IS NOT NULL GROUP BY ALL
    )
)
SELECT this.monday::VARCHAR AS week_start, this.category_id, this.click_count, this.rank,
    earlier.click_count AS previous_count, earlier.rank AS previous_rank,
    earlier.rank - this.rank AS rank_gain
FROM ranked AS this LEFT JOIN ranked AS earlier
    ON earlier.category_id = this.category_id AND earlier.monday = this.monday - 7

-- Every hundredth step and the last point of each series.
WITH points AS (
    SELECT * FROM scalar_summaries
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC) = 1
        AND reading IS NOT NULL
)
SELECT run_id, tag, step, wall_time, reading,
       step = max(step) OVER (PARTITION BY run_id, tag) AS is_last
FROM points
QUALIFY is_last OR step % 100 = 0

-- Runs with a NaN loss, and their last finite loss before it.
WITH points AS (
    SELECT * FROM scalar_summaries
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC) = 1
        AND reading IS NOT NULL
),
losses AS (
    SELECT *, min(step) FILTER (isnan(reading)) OVER (PARTITION BY run_id) AS first_nan_step
    FROM points
    WHERE tag = 'total_loss'
)
SELECT run_id, first_nan_step, max(wall_time) FILTER (step = first_nan_step) AS diverged_at,
       count(*) FILTER (isnan(reading)) AS nan_points,
       max(step) FILTER (isfinite(reading) AND step < first_nan_step) AS last_good_step,
       arg_max(reading, step) FILTER (isfinite(reading) AND step < first_nan_step) AS last_good_loss
FROM losses
WHERE first_nan_step IS NOT NULL
GROUP BY run_id, first_nan_step

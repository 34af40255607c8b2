-- The status of every run once all its summaries have arrived.
WITH latest AS (
    SELECT run_id, step AS latest_step, reading AS latest_loss
    FROM scalar_summaries
    WHERE tag = 'total_loss' AND reading IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY step DESC, wall_time DESC) = 1
)
SELECT run_id, max(wall_time) AS last_seen, latest_step, latest_loss,
       max(reading) FILTER (tag = 'test_accuracy' AND isfinite(reading)) AS best_accuracy,
       min(step) FILTER (tag = 'total_loss' AND isnan(reading)) AS first_nan_step
FROM scalar_summaries LEFT JOIN latest USING (run_id)
GROUP BY run_id, latest_step, latest_loss

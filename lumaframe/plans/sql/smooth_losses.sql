-- The exponential moving average of every loss series.
WITH points AS (
    SELECT * FROM scalar_summaries
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC) = 1
        AND reading IS NOT NULL
),
history AS (
    SELECT *, list(reading) OVER (PARTITION BY run_id, tag ORDER BY step) AS so_far
    FROM points
    WHERE suffix(tag, 'loss') AND isfinite(reading)
)
SELECT run_id, tag, step, reading,
       list_reduce(so_far, lambda s, v: 0.9 * s + 0.1 * v, 0::DOUBLE) AS smoothed
FROM history

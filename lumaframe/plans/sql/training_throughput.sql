-- Speed per run from its step times.
WITH points AS (
    SELECT * FROM scalar_summaries
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC) = 1
        AND reading IS NOT NULL
)
SELECT run_id, count(*) AS timed_steps,
       sum(flags.batch_size::BIGINT * flags.towers)::BIGINT AS examples,
       sum(reading) AS total_seconds, examples / total_seconds AS examples_per_sec,
       avg(reading / flags.towers) AS sec_per_batch
FROM points
WHERE tag = 'step_seconds' AND isfinite(reading) AND reading > 0
  AND flags.batch_size > 0 AND flags.towers > 0
GROUP BY run_id

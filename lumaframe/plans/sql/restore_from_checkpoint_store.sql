-- Each run's newest weights, averaged ones first.
WITH saved AS (
    SELECT * FROM checkpoint_tensors
    WHERE finished
    QUALIFY row_number() OVER (PARTITION BY run_id, step, param, slot ORDER BY saved_at DESC) = 1
),
newest AS (
    SELECT * FROM saved QUALIFY step = max(step) OVER (PARTITION BY run_id)
)
SELECT run_id, param, step, slot, shape, vals
FROM newest
WHERE slot IN ('averaged', 'raw') AND vals IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, param ORDER BY slot = 'raw') = 1

-- The last saved version of every tensor in each run's five highest finished steps.
SELECT run_id, step, param, slot, saved_at, shape, vals
FROM checkpoint_tensors
WHERE finished
QUALIFY row_number() OVER (PARTITION BY run_id, step, param, slot ORDER BY saved_at DESC) = 1
    AND dense_rank() OVER (PARTITION BY run_id ORDER BY step DESC) <= 5

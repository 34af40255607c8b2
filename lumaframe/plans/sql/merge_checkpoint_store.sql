-- The index of all finished checkpoints.
WITH saved AS (
    SELECT * FROM checkpoint_tensors
    WHERE finished
    QUALIFY row_number() OVER (PARTITION BY run_id, step, param, slot ORDER BY saved_at DESC) = 1
)
SELECT run_id, step, run_id || '/model.ckpt-' || step AS checkpoint_path, count(*) AS tensors,
       coalesce(sum(len(vals)), 0)::BIGINT AS n_values, max(saved_at) AS saved_at,
       step = max(step) OVER (PARTITION BY run_id) AS is_latest
FROM saved
GROUP BY run_id, step

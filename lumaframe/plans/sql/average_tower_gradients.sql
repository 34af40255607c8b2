-- Gradients and losses averaged over towers.
WITH tensors AS (
    SELECT DISTINCT ON (run_id, step, kind, tensor_name)
           *, regexp_replace(tensor_name, 'tower_[0-9]+/', '', 'g') AS base_name
    FROM tower_tensors
),
used AS (
    SELECT * FROM tensors WHERE kind IN ('gradient', 'loss') AND n_examples > 0 AND len(vals) > 0
),
verdicts AS (
    SELECT run_id, step, kind, base_name, count(*)::INT AS towers,
           sum(n_examples)::BIGINT AS examples,
           CASE WHEN count(DISTINCT len(vals)) > 1 THEN 'mismatch'
                WHEN bool_or(len(list_filter(vals, lambda v: isfinite(v))) < len(vals))
                THEN 'not_finite'
                ELSE 'ok' END AS status
    FROM used
    GROUP BY run_id, step, kind, base_name
),
elements AS (
    SELECT run_id, step, kind, base_name, i, sum(v * n_examples) / sum(n_examples) AS mean
    FROM (SELECT *, unnest(vals)::DOUBLE AS v, generate_subscripts(vals, 1) AS i FROM used)
    GROUP BY ALL
)
SELECT verdicts.*, if(status = 'ok', list(mean ORDER BY i), NULL) AS mean_vals
FROM verdicts JOIN elements USING (run_id, step, kind, base_name)
GROUP BY run_id, step, kind, base_name, towers, examples, status

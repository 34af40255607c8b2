-- The share of zero activations per layer and step.
WITH tensors AS (
    SELECT DISTINCT ON (run_id, step, kind, tensor_name)
           *, regexp_replace(tensor_name, 'tower_[0-9]+/', '', 'g') AS base_name
    FROM tower_tensors
)
SELECT run_id, step, base_name AS layer, count(*) AS n_values, count(*) FILTER (v = 0) AS n_zeros,
       n_zeros / n_values AS sparsity
FROM (SELECT *, unnest(vals) AS v FROM tensors WHERE kind = 'activation')
WHERE v IS NOT NULL
GROUP BY run_id, step, base_name

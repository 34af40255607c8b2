-- Adam on every run's first sound weights, one averaged gradient after another.
WITH RECURSIVE saved AS (
    SELECT * FROM checkpoint_tensors
    WHERE finished AND slot = 'raw'
    QUALIFY row_number() OVER (PARTITION BY run_id, step, param ORDER BY saved_at DESC) = 1
),
starts AS MATERIALIZED (
    SELECT run_id, param, step, vals FROM saved
    WHERE len(vals) > 0 AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
    QUALIFY step = min(step) OVER (PARTITION BY run_id, param)
),
towers AS MATERIALIZED (
    SELECT DISTINCT ON (run_id, step, tensor_name)
           run_id, step, n_examples, vals,
           regexp_replace(tensor_name, 'tower_[0-9]+/', '', 'g') AS param
    FROM tower_tensors
    WHERE kind = 'gradient' AND n_examples > 0 AND len(vals) > 0
),
due AS (
    SELECT run_id, param, towers.step,
           row_number() OVER (PARTITION BY run_id, param ORDER BY towers.step) AS t
    FROM towers JOIN starts USING (run_id, param)
    WHERE towers.step >= starts.step
    GROUP BY run_id, param, towers.step
    HAVING bool_and(len(towers.vals) = len(starts.vals)
                    AND len(list_filter(towers.vals, lambda v: isfinite(v))) = len(starts.vals))
),
gradients AS MATERIALIZED (
    SELECT run_id, param, step, t, i, sum(x * n_examples) / sum(n_examples) AS g
    FROM (SELECT *, unnest(vals)::DOUBLE AS x, generate_subscripts(vals, 1) AS i FROM towers)
    JOIN due USING (run_id, param, step)
    GROUP BY ALL
),
states AS (
    SELECT run_id, param, generate_subscripts(vals, 1) AS i, 0::BIGINT AS t, NULL::BIGINT AS step,
           unnest(vals)::DOUBLE AS w, 0::DOUBLE AS m, 0::DOUBLE AS v
    FROM starts
    UNION ALL
    SELECT run_id, param, i, t, step,
           w - 0.0002 * sqrt(1 - pow(0.99, t)) / (1 - pow(0.9, t)) * m / (sqrt(v) + 1e-8), m, v
    FROM (SELECT gradients.*, w, 0.9 * m + 0.1 * g AS m, 0.99 * v + 0.01 * g * g AS v
          FROM gradients JOIN states USING (run_id, param, i)
          WHERE gradients.t = states.t + 1)
)
SELECT run_id, param, t AS updates, step AS last_step, list(w ORDER BY i) AS weights,
       list(m ORDER BY i) AS adam_m, list(v ORDER BY i) AS adam_v
FROM (SELECT * FROM states QUALIFY t = max(t) OVER (PARTITION BY run_id, param))
GROUP BY run_id, param, t, step

-- The moving average of raw weights, folded element by element.
WITH saved AS (
    SELECT * FROM checkpoint_tensors
    WHERE finished
    QUALIFY row_number() OVER (PARTITION BY run_id, step, param, slot ORDER BY saved_at DESC) = 1
),
snapshots AS (
    SELECT * FROM saved
    WHERE slot = 'raw' AND len(vals) > 0
      AND len(list_filter(vals, lambda v: isfinite(v))) = len(vals)
    QUALIFY len(vals) = first(len(vals)) OVER (PARTITION BY run_id, param ORDER BY step)
),
elements AS (
    SELECT run_id, param, i, count(*) AS snapshots, max(step) AS last_step,
           list_reduce(
               list([v, least(0.9999, (1 + step::DOUBLE) / (10 + step::DOUBLE))] ORDER BY step),
               lambda a, b: [b[2] * a[1] + (1 - b[2]) * b[1], 0]
           )[1] AS average
    FROM (SELECT *, unnest(vals)::DOUBLE AS v, generate_subscripts(vals, 1) AS i FROM snapshots)
    GROUP BY run_id, param, i
)
SELECT run_id, param, snapshots, last_step, list(average ORDER BY i) AS averaged
FROM elements
GROUP BY ALL

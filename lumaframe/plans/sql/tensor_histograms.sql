-- Ten equal bins per activation and gradient, over all towers.
WITH tensors AS (
    SELECT DISTINCT ON (run_id, step, kind, tensor_name)
           *, regexp_replace(tensor_name, 'tower_[0-9]+/', '', 'g') AS base_name
    FROM tower_tensors
),
elements AS (
    SELECT run_id, step, kind, base_name, if(isfinite(v), v::DOUBLE + 0, NULL) AS v
    FROM (SELECT *, unnest(vals) AS v FROM tensors WHERE kind IN ('activation', 'gradient'))
),
ranged AS (
    SELECT *, min(v) OVER pooled AS low, max(v) OVER pooled AS high
    FROM elements
    WINDOW pooled AS (PARTITION BY run_id, step, kind, base_name)
),
binned AS (
    SELECT run_id, step, kind, base_name, low, high, count(*) - count(v) AS skipped,
           list(if(low = high, 0, least(9, floor(10 * (v - low) / (high - low)))))
               FILTER (v IS NOT NULL) AS bins
    FROM ranged
    WHERE low IS NOT NULL
    GROUP BY run_id, step, kind, base_name, low, high
)
SELECT run_id, step, kind, base_name, low, high,
       list_transform(range(10), lambda b: len(list_filter(bins, lambda x: x = b))) AS counts,
       skipped
FROM binned

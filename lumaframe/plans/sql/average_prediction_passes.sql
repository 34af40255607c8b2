-- Mean class probabilities over a run's passes.
WITH passes AS (
    SELECT DISTINCT ON (run_id, record_id, pass_no)
           run_id, record_id, pass_no,
           list_transform(logits, lambda z: exp(z::DOUBLE - list_max(logits)::DOUBLE)) AS odds
    FROM class_scores
    WHERE len(logits) = 10 AND len(list_filter(logits, lambda z: isfinite(z))) = 10
),
per_class AS (
    SELECT run_id, record_id, class, count(*)::INT AS n, avg(odds[class] / list_sum(odds)) AS p
    FROM (SELECT *, unnest(range(1, 11)) AS class FROM passes)
    GROUP BY ALL
),
means AS (
    SELECT run_id, record_id, n AS passes, list(p ORDER BY class) AS probabilities
    FROM per_class
    GROUP BY ALL
)
SELECT *, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS prediction FROM means

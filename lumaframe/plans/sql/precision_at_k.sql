-- How often the label is among a run's k highest scores.
WITH scores AS (
    SELECT DISTINCT ON (run_id, record_id)
           run_id, record_id, logits::DOUBLE[] AS z,
           (list_position(logits, list_max(logits)) - 1)::INT AS prediction
    FROM class_scores
    WHERE pass_no = 0 AND len(logits) = 10 AND len(list_filter(logits, lambda z: isfinite(z))) = 10
),
labelled AS (
    SELECT scores.*, label
    FROM scores JOIN image_records USING (record_id)
    WHERE label BETWEEN 0 AND 9
),
ranked AS (
    SELECT run_id, len(list_filter(z, lambda v: v > z[label + 1])) AS ahead,
           unnest(range(1, 6))::INT AS k
    FROM labelled
)
SELECT run_id, k, count(*) AS examples, count(*) FILTER (ahead < k) AS hits,
       hits / examples AS precision_at_k
FROM ranked
GROUP BY run_id, k

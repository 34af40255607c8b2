-- Softmax and per-class binary cross-entropy per run.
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
losses AS (
    SELECT *, ln(list_sum(list_transform(z, lambda v: exp(v - list_max(z)))))
              + (list_max(z) - z[label + 1]) AS loss
    FROM labelled
)
SELECT run_id, count(*) AS examples, avg(loss) AS cross_entropy,
       avg(list_avg(list_transform(
           z, lambda v, i: greatest(v, 0) - if(i = label + 1, v, 0) + ln(1 + exp(-abs(v)))
       ))) AS binary_cross_entropy
FROM losses
GROUP BY run_id

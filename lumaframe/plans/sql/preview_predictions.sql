-- Each run's first 20 predictions.
WITH scores AS (
    SELECT DISTINCT ON (run_id, record_id)
           run_id, record_id, logits::DOUBLE[] AS z,
           (list_position(logits, list_max(logits)) - 1)::INT AS prediction
    FROM class_scores
    WHERE pass_no = 0 AND len(logits) = 10 AND len(list_filter(logits, lambda z: isfinite(z))) = 10
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY record_id) - 1)::INT AS pos,
       record_id, prediction, label
FROM scores LEFT JOIN image_records USING (record_id)
QUALIFY pos < 20

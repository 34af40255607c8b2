-- Records per run, true class and predicted class.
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
)
SELECT run_id, label, prediction, count(*) AS examples FROM labelled GROUP BY ALL

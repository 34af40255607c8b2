-- Cross-entropy plus the weight penalty of the newest checkpoint.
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
),
saved AS (
    SELECT * FROM checkpoint_tensors
    WHERE finished
    QUALIFY row_number() OVER (PARTITION BY run_id, step, param, slot ORDER BY saved_at DESC) = 1
),
newest AS (
    SELECT * FROM saved QUALIFY step = max(step) OVER (PARTITION BY run_id)
),
penalties AS (
    SELECT run_id, step, if(isfinite(squares), squares * 0.0005, NULL) AS penalty
    FROM (
        SELECT run_id, step,
               coalesce(sum(list_sum(list_transform(vals::DOUBLE[], lambda v: v * v)))
                        FILTER (slot = 'raw' AND suffix(param, '/weights')), 0) AS squares
        FROM newest
        GROUP BY ALL
    )
)
SELECT run_id, step, avg(loss) AS cross_entropy, penalty, avg(loss) + penalty AS total_loss
FROM losses JOIN penalties USING (run_id)
GROUP BY run_id, step, penalty

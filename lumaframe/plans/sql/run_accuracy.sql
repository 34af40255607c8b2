-- Accuracy per run, overall and as a mean over batches of 100.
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
batches AS (
    SELECT run_id, batch_no, count(*) AS size, count(*) FILTER (prediction = label) AS hits
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY record_id) - 1) // 100 AS batch_no
        FROM labelled
    )
    GROUP BY ALL
)
SELECT run_id, sum(size)::BIGINT AS examples, sum(hits)::BIGINT AS correct,
       sum(hits) / sum(size) AS accuracy, 1 - sum(hits) / sum(size) AS error_rate,
       count(*) AS batches, 100 * avg(hits / size) AS batch_mean_percent
FROM batches
GROUP BY run_id

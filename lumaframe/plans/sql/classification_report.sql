-- Precision, recall and F1 per run and class, with macro averages.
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
per_class AS (
    SELECT run_id, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct,
           correct / nullif(predicted, 0) AS class_precision,
           correct / nullif(support, 0) AS class_recall,
           2 * correct / nullif(support + predicted, 0) AS f1
    FROM (SELECT *, unnest(range(10))::INT AS class FROM labelled)
    GROUP BY run_id, class
)
SELECT run_id, class AS label, support, predicted, correct, class_precision, class_recall, f1
FROM per_class
UNION ALL
SELECT run_id, -1, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
       avg(class_precision), avg(class_recall), avg(f1)
FROM per_class
GROUP BY run_id

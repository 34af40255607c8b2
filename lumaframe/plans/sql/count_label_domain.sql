-- Declared and observed labels with their record counts.
WITH seen AS (
    SELECT label, split FROM image_records WHERE label IS NOT NULL
    UNION ALL
    SELECT range::INT, NULL FROM range(10)
)
SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_rank,
       label BETWEEN 0 AND 9 AS declared,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM seen
GROUP BY label

-- The lines of each run's accuracy log.
WITH points AS (
    SELECT * FROM scalar_summaries
    QUALIFY row_number() OVER (PARTITION BY run_id, tag, step ORDER BY wall_time DESC) = 1
        AND reading IS NOT NULL
),
logged AS (
    SELECT *, if(isnan(reading), 'nan', printf('%.4f', reading)) AS number
    FROM points
    WHERE tag IN ('test_accuracy', 'total_loss') AND step % 100 = 0
)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY step, tag = 'total_loss') - 1 AS line_no,
       step,
       'iteration ' || step || if(
           tag = 'total_loss', ' training loss: ' || number, ' test accuracy: ' || number || '%'
       ) AS line_text
FROM logged

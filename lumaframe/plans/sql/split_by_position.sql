-- Two splits of the trainable records by their position.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS pos, count(*) OVER () AS n
    FROM image_records
    WHERE height = 32 AND width = 32 AND channels = 3 AND octet_length(pixels) = 3072
      AND split = 'train' AND label BETWEEN 0 AND 9
)
SELECT record_id, label, pos,
       if(pos < 9 * n // 10, 'fit', 'holdout') AS holdout_role,
       if(pos < 67 * n // 100, 'fit', 'validation') AS validation_role
FROM numbered

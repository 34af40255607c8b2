-- Consecutive batches of 100 trainable records.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS pos, count(*) OVER () AS n
    FROM image_records
    WHERE height = 32 AND width = 32 AND channels = 3 AND octet_length(pixels) = 3072
      AND split = 'train' AND label BETWEEN 0 AND 9
)
SELECT pos // 100 AS batch_no, count(*)::INT AS examples,
       list(record_id ORDER BY pos) AS record_ids,
       unhex(string_agg(hex(pixels), '' ORDER BY pos)) AS pixels,
       list(list_transform(range(10), lambda c: (c = label)::DOUBLE) ORDER BY pos) AS targets
FROM numbered
GROUP BY 1

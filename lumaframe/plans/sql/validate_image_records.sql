-- The first fault of every image record.
SELECT record_id, split,
       CASE WHEN pixels IS NULL OR octet_length(pixels) = 0 THEN 'no_pixels'
            WHEN [height, width, channels] IS DISTINCT FROM [32, 32, 3] THEN 'wrong_shape'
            WHEN octet_length(pixels) != 3072 THEN 'wrong_length'
            WHEN label NOT BETWEEN 0 AND 9 OR (label IS NULL AND split = 'train') THEN 'bad_label'
            ELSE 'ok' END AS status,
       octet_length(pixels) AS n_bytes
FROM image_records

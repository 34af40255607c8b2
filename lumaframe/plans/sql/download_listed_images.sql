-- What copying each listed id should give.
WITH ids AS (
    SELECT list_id, line_no, split,
           nullif(trim(line_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS image_id
    FROM manifest_lines
),
wanted AS (
    SELECT image_id, image_id || '.png' AS file_name, count(*) AS mentions
    FROM ids
    WHERE image_id IS NOT NULL
    GROUP BY image_id
)
SELECT image_id, wanted.file_name, mentions,
       CASE WHEN store.file_name IS NULL THEN 'missing'
            WHEN file_bytes IS NULL THEN 'unreadable'
            ELSE 'copied' END AS status,
       octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM wanted LEFT JOIN image_files AS store ON store.file_name = wanted.file_name

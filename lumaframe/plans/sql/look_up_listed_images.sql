-- The file that each list line names.
WITH ids AS (
    SELECT list_id, line_no, split,
           nullif(trim(line_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS image_id
    FROM manifest_lines
)
SELECT ids.*,
       CASE WHEN image_id IS NULL THEN 'blank'
            WHEN file_name IS NULL THEN 'missing'
            ELSE 'found' END AS status,
       file_bytes
FROM ids LEFT JOIN image_files ON file_name = image_id || '.png'

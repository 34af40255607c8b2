-- Every list line with its place among all lines and in its split.
WITH ids AS (
    SELECT list_id, line_no, split,
           nullif(trim(line_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS image_id
    FROM manifest_lines
)
SELECT list_id, line_no, split,
       row_number() OVER (ORDER BY split = 'test', list_id, line_no) - 1 AS pos,
       row_number() OVER (PARTITION BY split ORDER BY list_id, line_no) - 1 AS split_pos,
       image_id, 'images/' || image_id || '.png' AS uri
FROM ids

-- List lines beside the label lines with the same number.
WITH ids AS (
    SELECT list_id, line_no, split,
           nullif(trim(line_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS image_id
    FROM manifest_lines
),
classes AS (
    SELECT list_id, line_no,
           CASE WHEN regexp_full_match(text, '[0-9](\.0)?') THEN left(text, 1)::INT END AS label
    FROM (SELECT *, trim(line_text, ' ' || chr(9) || chr(13) || chr(10)) AS text FROM label_lines)
)
SELECT list_id, line_no, split, image_id, label
FROM ids JOIN classes USING (list_id, line_no)

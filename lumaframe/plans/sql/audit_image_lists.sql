-- Line counts and faults per list.
WITH ids AS (
    SELECT list_id, line_no, split,
           nullif(trim(line_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS image_id
    FROM manifest_lines
),
classes AS (
    SELECT list_id, line_no,
           CASE WHEN regexp_full_match(text, '[0-9](\.0)?') THEN left(text, 1)::INT END AS label
    FROM (SELECT *, trim(line_text, ' ' || chr(9) || chr(13) || chr(10)) AS text FROM label_lines)
),
counts AS (
    SELECT coalesce(ids.list_id, classes.list_id) AS list_id,
           count(ids.line_no) AS n_ids,
           count(classes.line_no) AS n_labels,
           count(*) FILTER (ids.line_no IS NULL OR classes.line_no IS NULL) AS unpaired,
           count(ids.line_no) FILTER (image_id IS NULL) AS blank_ids,
           count(image_id) FILTER (file_name IS NULL) AS missing_files,
           count(classes.line_no) FILTER (label IS NULL) AS bad_labels
    FROM ids
    FULL JOIN classes ON ids.list_id = classes.list_id AND ids.line_no = classes.line_no
    LEFT JOIN image_files ON file_name = image_id || '.png'
    GROUP BY 1
)
SELECT *, unpaired + blank_ids + missing_files + bad_labels = 0 AS ready FROM counts

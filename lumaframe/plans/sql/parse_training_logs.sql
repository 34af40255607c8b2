-- The fields of the log lines that have a known form.
WITH texts AS (
    SELECT DISTINCT run_id, line_no, trim(line_text, ' ' || chr(9) || chr(13) || chr(10)) AS text
    FROM log_lines
),
matches AS (
    SELECT run_id, line_no,
           regexp_extract(
               text, '^iteration ([0-9]{1,18}) test accuracy: (-?[0-9]+\.[0-9]+|nan|inf|-inf)%$',
               ['step', 'percent']
           ) AS accuracy,
           regexp_extract(
               text, '^iteration ([0-9]{1,18}) (?:training )?loss: (-?[0-9]+\.[0-9]+|nan|inf|-inf)$',
               ['step', 'loss']
           ) AS plain,
           regexp_extract(
               text,
               '^([0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
               || '(?:\.[0-9]{6})?): step ([0-9]{1,18}), loss = (-?[0-9]+\.[0-9]+|nan|inf|-inf)'
               || ' \((-?[0-9]+\.[0-9]+|nan|inf|-inf) examples/sec;'
               || ' (-?[0-9]+\.[0-9]+|nan|inf|-inf) sec/batch\)$',
               ['time', 'step', 'loss', 'rate', 'seconds']
           ) AS speed
    FROM texts
)
SELECT run_id, line_no, (accuracy.step || plain.step || speed.step)::BIGINT AS step,
       try_cast(accuracy.percent AS DOUBLE) AS accuracy_percent,
       try_cast(plain.loss || speed.loss AS DOUBLE) AS loss,
       try_cast(speed.rate AS DOUBLE) AS examples_per_sec,
       try_cast(speed.seconds AS DOUBLE) AS sec_per_batch,
       try_cast(speed.time || '+00' AS TIMESTAMPTZ) AS logged_at
FROM matches
WHERE accuracy.step != '' OR plain.step != '' OR logged_at IS NOT NULL

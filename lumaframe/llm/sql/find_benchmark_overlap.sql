WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), stretches AS MATERIALIZED (
    SELECT row_no, is_item, id, n, start,
           list(word) OVER (PARTITION BY row_no ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS start
          FROM texts)
), item_windows AS (
    SELECT DISTINCT id AS item_id, len(ahead) AS width, ahead AS phrase
    FROM stretches
    WHERE is_item AND len(ahead) = least(n, 10)
), document_windows AS (
    SELECT row_no, start, width, ahead[1:width] AS phrase
    FROM stretches JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS place
          FROM document_windows JOIN item_windows USING (width, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item

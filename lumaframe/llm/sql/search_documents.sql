WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT DISTINCT true, item_id, text FROM benchmark)
), counts AS MATERIALIZED (
    SELECT row_no, is_item, id, n, term, count(*) AS tf
    FROM (SELECT row_no, is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(*) AS n_documents, sum(len(terms))::BIGINT AS n_terms
    FROM texts
    WHERE NOT is_item AND len(terms) > 0
), postings AS (
    SELECT row_no, id, term, tf,
           floor(1000 * ln((2 * n_documents + 2)::DOUBLE
                           / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           100 - 25 + 25 * n * n_documents // n_terms AS norm
    FROM counts, corpus
    WHERE NOT is_item
), scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, postings.id AS doc_id,
           sum(item.tf * weight * (1000000000 * postings.tf // (1000 * postings.tf + 12 * norm))
           )::BIGINT AS score
    FROM counts AS item JOIN postings USING (term)
    WHERE item.is_item
    GROUP BY item.row_no, item.id, postings.row_no, postings.id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id,
       score
FROM scores
WHERE score > 0
QUALIFY rank <= 20

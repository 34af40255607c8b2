WITH given AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT *, row_number() OVER in_order AS place,
           role IS DISTINCT FROM lag(role) OVER in_order AS opens,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained
    FROM given
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY place)) AS loss_sha256,
       sum(length('<text>' || text) + len(regexp_extract_all(text, '<\\*(turn|text|/turn)>'))
           + CASE WHEN opens THEN length('<turn>' || role || '</turn>') + 1 ELSE 0 END
       )::BIGINT AS formatted_chars
FROM placed
GROUP BY conv_id

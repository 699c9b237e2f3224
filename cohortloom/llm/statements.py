"""Reference SQL queries for validating the benchmark overlap and maximal chats jobs with DuckDB."""

BENCHMARK_OVERLAP_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark
    )
), places AS (
    SELECT row_no, id, is_item, n_words, place, word,
           string_agg(word || ' ', '')
               OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM (
        SELECT row_no, id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM numbered
    )
), hit_words AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.place, d.place + least(i.n_words, 10))) AS place
    FROM places d JOIN places i ON d.word = i.word AND starts_with(d.passage, i.passage)
    WHERE NOT d.is_item AND i.is_item AND i.place <= greatest(i.n_words - 10, 0)
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

# Assumes the logs have no tied turn numbers and no chat template markers in their text.
MAXIMAL_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') || '<|im_end|>' AS body,
           '<|im_start|>' || coalesce(role, 'unknown') || chr(10) || body || chr(10) AS piece
    FROM conversations
), placed AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY conv_id ORDER BY turn) - 1 AS body_end FROM turns
), rendered AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(piece, '' ORDER BY turn) AS text,
           string_agg((body_end - length(body)) || ':' || body_end, ',' ORDER BY turn)
               FILTER (role = 'assistant') AS spans
    FROM placed GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies, text, coalesce(spans, '') AS loss_spans
FROM rendered chat
WHERE NOT EXISTS (
    SELECT 1 FROM rendered longer WHERE longer.n_turns > chat.n_turns AND starts_with(longer.text, chat.text)
)
GROUP BY n_turns, text, spans
"""

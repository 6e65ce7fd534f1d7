"""DuckDB SQL for the corpus queries whose results SQL can state. The tests compare the two."""

EXACT_COPY_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS places(place)
    WHERE len(words) > 0
),
following AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING
                                                                       AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
),
phrases AS (
    SELECT row_no, place, array_to_string(words[:size], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(place, place + size)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

"""Reference SQL, in DuckDB's dialect, for the exactly specified output columns of the corpus jobs.

The queries favor clarity over speed. Tests compare job output against them; the jobs themselves never run them.
"""

import string

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

BASE_MENTIONS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, '') AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), mentions AS (
    SELECT doc_id, place, CASE
        WHEN starts_with(run, 'under the mit license ') THEN 'mit'
        WHEN starts_with(run, 'apache license version 2 ') THEN 'apache-2'
        WHEN starts_with(run, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM ahead WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY ALL
"""

# DuckDB has no CRC-32, so this query reads ``held_out`` for each ``doc_id`` from a table named ``folds``.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS seen,
        count(*) FILTER (NOT held_out) OVER () AS train_tokens
    FROM tokens
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (seen > 0) AS n_known, train_tokens,
    sum(log10((seen + 1) / (train_tokens + 1 + (SELECT count(DISTINCT token) FROM tokens WHERE NOT held_out))))
        AS base_score
FROM counted GROUP BY ALL
"""

SHINGLE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id HAVING 100 * count(*) >= 90 * (max(a.n_shingles + b.n_shingles) - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source) AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})) AS size FROM documents)
"""

"""DuckDB reference implementations of the ``queries`` expressible in SQL. Tests compare the two results."""

_NORMALISED_CTE = """
normalised AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\\x20\\x09-\\x0D]+') AS words
    FROM documents
)"""

EXACT_DUPLICATES_SQL = f"""
WITH {_NORMALISED_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY lowered)
"""

SHARED_LINES_SQL = f"""
WITH {_NORMALISED_CTE},
lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number,
           trim(unnest(string_split(lowered, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key
    FROM normalised
),
shared AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN shared ON lines.key = shared.key
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {_NORMALISED_CTE},
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM normalised)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n
"""

# Covers the ``language_model_scores`` columns that do not depend on word classes. DuckDB has no CRC-32,
# so a ``folds`` table must provide each document's ``held_out`` flag.
UNIGRAM_SCORES_SQL = f"""
WITH {_NORMALISED_CTE},
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, chr(10))) AS token
    FROM normalised JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

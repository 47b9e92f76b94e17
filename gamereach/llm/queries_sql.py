"""Brute-force DuckDB SQL reference implementations of the corpus queries with one exact result."""

EXACT_DUPLICATES = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        concat_ws(
            ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
            lead(word, 3) OVER text, lead(word, 4) OVER text
        ) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

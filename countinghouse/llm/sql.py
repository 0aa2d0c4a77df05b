"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

# The retained bytes are the gaps around the repeated windows, including the one after the last.
REPEATED_PASSAGES = """
WITH docs AS (
    SELECT doc_id, encode(coalesce(text, '')) AS data, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, start, data[start + 1 : start + 50] AS content
    FROM (SELECT doc_id, unnest(range(n_bytes - 49)) AS start FROM docs) JOIN docs USING (doc_id)
), copies AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), edges AS (
    SELECT doc_id, start, true AS is_copy FROM copies
    UNION ALL SELECT doc_id, n_bytes, false FROM docs
), gaps AS (
    SELECT *, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS reached FROM edges
    QUALIFY reached IS NULL OR reached < start
)
SELECT doc_id, n_bytes, (n_bytes - sum(start - coalesce(reached, 0)))::BIGINT AS n_removed,
    count(*) FILTER (is_copy) AS n_spans,
    sha256(unhex(string_agg(hex(data[coalesce(reached, 0) + 1 : start]), '' ORDER BY start)))
        AS kept_sha256
FROM docs JOIN gaps USING (doc_id)
GROUP BY doc_id, n_bytes
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(w) - 4, 1))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INTEGER AS distance
    FROM codes q, codes c WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INTEGER AS rank,
    vec_id, distance
FROM distances QUALIFY rank <= 10
"""

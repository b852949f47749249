"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION SELECT 'item', item_id, text FROM benchmark
    ), split AS (
        SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
    ), widths AS (
        SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE kind = 'item' AND len(words) > 0
    ), shingles AS (
        SELECT DISTINCT kind, id, hash(words) AS version, unnest(
            [array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS shingle
        FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 5)
    ), items AS (
        SELECT id, version, shingle, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE kind = 'item'
    )
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE kind = 'document'
    GROUP BY shingles.id, items.id, items.version, size
    HAVING 100 * count(*) >= 80 * size
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        SELECT * FROM shingles JOIN sizes USING (doc_id)
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings
        WHERE len([v FOR v IN embedding IF isfinite(v)]) = len(embedding) AND len([v FOR v IN embedding IF v != 0]) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
        WHERE CASE WHEN len(a.x) = len(b.x) THEN list_cosine_similarity(a.x, b.x) >= 0.95 END
    ), reach AS (
        SELECT vec_id, vec_id AS reached FROM embeddings
        UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
           min(reached) AS component_id, vec_id = min(reached) AS kept
    FROM reach GROUP BY vec_id
"""

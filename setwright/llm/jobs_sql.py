"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
        WHERE q.vec_id % 50 = 0
    )
    QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE vectors AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
    ), links AS (
        SELECT a.vec_id, b.vec_id AS other
        FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id != b.vec_id
        WHERE list_cosine_similarity(a.v, b.v) >= 0.98
    ), reachable AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION
        SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reachable GROUP BY vec_id
"""

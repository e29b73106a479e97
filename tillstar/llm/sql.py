"""Brute-force DuckDB SQL reference queries that the tests compare the embedding jobs against."""

_VECTORS_CTE = """
    vectors AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0)"""

EMBEDDING_GROUPS = f"""
    WITH RECURSIVE {_VECTORS_CTE},
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id != b.vec_id
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END),
    reached(vec_id, origin) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(origin) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id"""

EXACT_NEAREST_EMBEDDINGS = f"""
    WITH {_VECTORS_CTE}
    SELECT q.vec_id AS query_id,
           (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.v, c.v), c.vec_id))::INT AS rank,
           c.vec_id, list_distance(q.v, c.v) AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0 QUALIFY rank <= 10"""

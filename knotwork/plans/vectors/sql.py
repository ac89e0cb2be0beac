"""DuckDB reference SQL for exact nearest neighbours, using brute-force pairwise comparison."""

VECTOR_KNN_EXACT = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x != 0]) > 0),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id != b.vec_id)
SELECT vec_id,
       row_number() OVER (
           PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbor_id
       )::INT AS neighbor_rank,
       neighbor_id, similarity
FROM scored QUALIFY neighbor_rank <= 5"""

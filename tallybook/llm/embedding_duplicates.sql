WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
checked AS MATERIALIZED (FROM usable),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id FROM checked a, checked b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reach AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT reach.vec_id, other_id FROM reach JOIN links ON links.vec_id = reached_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached_id) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id

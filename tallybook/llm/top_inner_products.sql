WITH finite AS MATERIALIZED (
    FROM embeddings WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
quantized AS MATERIALIZED (SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM finite),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantized q, quantized c WHERE q.vec_id % 20 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20

WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
    FROM embeddings WHERE embedding IS NOT NULL
),
pairs AS (
    SELECT x.vec_id, y.vec_id AS neighbor_vec_id,
           CASE WHEN x.norm > 0 AND y.norm > 0 THEN list_dot_product(x.e, y.e) / (x.norm * y.norm) ELSE 0.0 END AS cosine_similarity
    FROM v x JOIN v y ON x.vec_id <> y.vec_id
)
SELECT vec_id, rank, neighbor_vec_id, cosine_similarity FROM (
    SELECT vec_id, CAST(row_number() OVER (PARTITION BY vec_id ORDER BY cosine_similarity DESC, neighbor_vec_id) AS INTEGER) AS rank,
           neighbor_vec_id, cosine_similarity
    FROM pairs
) WHERE rank <= 10

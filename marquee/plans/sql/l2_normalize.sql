WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
n AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm FROM v)
SELECT vec_id, norm, CASE WHEN norm > 0 THEN list_transform(e, lambda x: x / norm) ELSE list_transform(e, lambda x: 0.0) END AS unit
FROM n

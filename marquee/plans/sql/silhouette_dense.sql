WITH pts AS (
    SELECT vec_id, label AS cluster, CAST(embedding AS DOUBLE[]) AS e FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL
),
sample AS (
    SELECT * FROM pts QUALIFY row_number() OVER (ORDER BY sha1('42|' || CAST(vec_id AS VARCHAR)), vec_id) <= 5000
),
sizes AS (SELECT cluster, count(*) AS n FROM sample GROUP BY cluster),
dist AS (
    SELECT x.vec_id, x.cluster AS own, y.cluster AS other, sum(sqrt(list_sum(list_transform(list_zip(x.e, y.e), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))) AS total
    FROM sample x JOIN sample y ON x.vec_id <> y.vec_id
    GROUP BY x.vec_id, x.cluster, y.cluster
),
per_row AS (
    SELECT s.vec_id, s.cluster,
        (SELECT CASE WHEN z.n > 1 THEN coalesce(max(d.total) FILTER (WHERE d.other = s.cluster), 0.0) / (z.n - 1) ELSE 0.0 END
         FROM dist d, sizes z WHERE d.vec_id = s.vec_id AND z.cluster = s.cluster GROUP BY z.n) AS a,
        (SELECT min(d.total / z2.n) FROM dist d JOIN sizes z2 ON z2.cluster = d.other WHERE d.vec_id = s.vec_id AND d.other <> s.cluster) AS b,
        (SELECT n FROM sizes z3 WHERE z3.cluster = s.cluster) AS own_n
    FROM sample s
),
scores AS (
    SELECT CASE WHEN own_n <= 1 OR greatest(a, b) = 0 OR b IS NULL THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM per_row
)
SELECT CAST((SELECT count(*) FROM sample) AS BIGINT) AS n_rows, CAST((SELECT count(*) FROM sizes) AS BIGINT) AS n_clusters,
       CASE WHEN (SELECT count(*) FROM sizes) BETWEEN 2 AND (SELECT count(*) FROM sample) - 1 THEN (SELECT avg(s) FROM scores) END AS silhouette

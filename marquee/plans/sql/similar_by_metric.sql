WITH {{features_cte}},
core_stats AS (SELECT title_id, active, n_active FROM core_features),
query AS (SELECT title_id AS qid, active AS qa, n_active AS qn FROM core_stats WHERE title_id = (SELECT min(title_id) FROM core_stats)),
scored AS (
    SELECT c.title_id AS neighbor_title_id, CAST(len(list_intersect(c.active, q.qa)) AS DOUBLE) AS i,
           CAST(q.qn AS DOUBLE) AS a, CAST(c.n_active AS DOUBLE) AS b, q.qid
    FROM core_stats c CROSS JOIN query q
),
by_metric AS (
    SELECT 'euclidean' AS metric, neighbor_title_id, 0.0 - (sqrt(a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'l2' AS metric, neighbor_title_id, 0.0 - (sqrt(a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'minkowski' AS metric, neighbor_title_id, 0.0 - (sqrt(a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'sqeuclidean' AS metric, neighbor_title_id, 0.0 - ((a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'manhattan' AS metric, neighbor_title_id, 0.0 - ((a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'l1' AS metric, neighbor_title_id, 0.0 - ((a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'cityblock' AS metric, neighbor_title_id, 0.0 - ((a + b - 2 * i)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'chebyshev' AS metric, neighbor_title_id, 0.0 - (CASE WHEN a + b - 2 * i > 0 THEN 1.0 ELSE 0.0 END) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'hamming' AS metric, neighbor_title_id, 0.0 - ((a + b - 2 * i) / (SELECT CAST(count(*) AS DOUBLE) FROM dictionary)) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'jaccard' AS metric, neighbor_title_id, 0.0 - (CASE WHEN a + b - i > 0 THEN (a + b - 2 * i) / (a + b - i) ELSE 0.0 END) AS score FROM scored WHERE neighbor_title_id <> qid
    UNION ALL SELECT 'dice' AS metric, neighbor_title_id, 0.0 - (CASE WHEN a + b > 0 THEN (a + b - 2 * i) / (a + b) ELSE 0.0 END) AS score FROM scored WHERE neighbor_title_id <> qid
)
SELECT metric, rank, neighbor_title_id, score FROM (
    SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY score DESC, neighbor_title_id) AS INTEGER) AS rank,
           neighbor_title_id, score FROM by_metric
) WHERE rank <= 10

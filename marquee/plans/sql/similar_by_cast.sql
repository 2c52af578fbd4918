WITH {{features_cte}},
query AS (SELECT title_id AS qid, active AS qa, n_active AS qn FROM cast_features
          WHERE title_id = (SELECT min(title_id) FROM cast_features WHERE len(list_filter(active, lambda f: starts_with(f, 'Actor:'))) > 0)),
scored AS (
    SELECT c.title_id AS neighbor_title_id, CAST(len(list_intersect(c.active, q.qa)) AS DOUBLE) AS i,
           CAST(q.qn AS DOUBLE) AS a, CAST(c.n_active AS DOUBLE) AS b, q.qid
    FROM cast_features c CROSS JOIN query q
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY CASE WHEN a > 0 AND b > 0 THEN sqrt((i * i) / (a * b)) ELSE 0.0 END DESC, neighbor_title_id) AS INTEGER) AS rank,
           neighbor_title_id, CASE WHEN a > 0 AND b > 0 THEN sqrt((i * i) / (a * b)) ELSE 0.0 END AS cosine_similarity
    FROM scored WHERE neighbor_title_id <> qid
)
SELECT t.rank, t.neighbor_title_id, t.cosine_similarity, k.title, k.platform, k.type, k.release_year
FROM top t JOIN catalog k ON k.title_id = t.neighbor_title_id WHERE t.rank <= 10

WITH {{features_cte}},
one_label AS (SELECT title_id, CAST(min(cluster) AS INTEGER) AS cluster FROM prior_labels WHERE cluster IS NOT NULL GROUP BY title_id),
attached AS (
    SELECT k.title_id, k.title, k.platform, k.type, k.release_year, l.cluster
    FROM catalog k LEFT JOIN one_label l USING (title_id)
),
labelled AS (SELECT * FROM attached WHERE cluster IS NOT NULL),
sizes AS (SELECT cluster, count(*) AS n FROM labelled GROUP BY cluster),
hits AS (
    SELECT l.cluster, f.feature, count(*) AS hits
    FROM labelled l JOIN (SELECT title_id, unnest(active) AS feature FROM core_features) f USING (title_id)
    GROUP BY l.cluster, f.feature
),
means AS (
    SELECT s.cluster, d.feature, CAST(coalesce(h.hits, 0) AS DOUBLE) / s.n AS mean
    FROM sizes s CROSS JOIN dictionary d LEFT JOIN hits h ON h.cluster = s.cluster AND h.feature = d.feature
)
SELECT cluster, feature, mean FROM means

WITH {{features_cte}},
shown AS (
    SELECT DISTINCT platform, trim(regexp_replace(lower(title), '{{ws}}+', ' ', 'g')) AS text, release_year,
           CASE WHEN lower(type) = 'movie' THEN 'film' WHEN contains(lower(type), 'tv') THEN 'series' ELSE 'other' END AS kind
    FROM catalog WHERE title IS NOT NULL
),
platforms AS (SELECT c.platform, (SELECT count(*) FROM shown s WHERE s.platform = c.platform) AS works FROM (SELECT DISTINCT platform FROM catalog) c),
shared AS (
    SELECT a.platform AS a, b.platform AS b, count(*) AS n
    FROM shown a JOIN shown b ON a.text = b.text AND a.kind = b.kind AND a.release_year IS NOT DISTINCT FROM b.release_year AND a.platform < b.platform
    GROUP BY ALL
),
profile AS (
    SELECT platform, feature, count(*) / any_value(size) AS share
    FROM (SELECT c.platform, unnest(f.active) AS feature, count(*) OVER (PARTITION BY c.platform) AS size
          FROM catalog c JOIN core_features f USING (title_id))
    GROUP BY ALL
),
norms AS (SELECT platform, sqrt(sum(share * share)) AS norm FROM profile GROUP BY ALL),
dots AS (
    SELECT p.platform AS a, q.platform AS b, sum(p.share * q.share) AS dot
    FROM profile p JOIN profile q ON p.feature = q.feature AND p.platform < q.platform GROUP BY ALL
)
SELECT p.platform AS platform_a, q.platform AS platform_b, p.works AS works_a, q.works AS works_b,
       coalesce(s.n, 0) AS works_shared,
       coalesce(coalesce(s.n, 0) / nullif(p.works + q.works - coalesce(s.n, 0), 0), 0.0) AS overlap,
       coalesce(d.dot / (m.norm * n.norm), 0.0) AS profile_similarity
FROM platforms p JOIN platforms q ON p.platform < q.platform
LEFT JOIN shared s ON s.a = p.platform AND s.b = q.platform
LEFT JOIN dots d ON d.a = p.platform AND d.b = q.platform
LEFT JOIN norms m ON m.platform = p.platform LEFT JOIN norms n ON n.platform = q.platform

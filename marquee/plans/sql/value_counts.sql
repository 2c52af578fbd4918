WITH {{features_cte}}
SELECT 'platform' AS "column", platform AS value, count(*) AS n FROM catalog WHERE platform IS NOT NULL GROUP BY platform
UNION ALL SELECT 'type', type, count(*) FROM catalog WHERE type IS NOT NULL GROUP BY type

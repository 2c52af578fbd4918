WITH {{features_cte}}
SELECT 'catalog' AS "table", (SELECT count(*) FROM catalog) AS n_rows, CAST(16 AS BIGINT) AS n_columns
UNION ALL SELECT 'core_features', (SELECT count(*) FROM core_features), (SELECT count(*) FROM dictionary)
UNION ALL SELECT 'cast_features', (SELECT count(*) FROM cast_features), (SELECT count(*) + 6 FROM vocab WHERE field = 'cast_list')

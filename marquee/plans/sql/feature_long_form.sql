WITH {{features_cte}}
SELECT f.title_id, f.feature, d."index" FROM (SELECT title_id, unnest(active) AS feature FROM core_features) f
JOIN dictionary d USING (feature)

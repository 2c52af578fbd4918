WITH {{features_cte}}
SELECT * FROM cast_features

WITH {{features_cte}}
SELECT * FROM core_features

WITH {{features_cte}}
SELECT "index", feature, block FROM dictionary

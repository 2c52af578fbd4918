WITH {{features_cte}}
SELECT field, rank, token, n FROM vocab

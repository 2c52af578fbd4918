WITH {{features_cte}}
SELECT field, rank, token, n FROM ranked_tokens WHERE field IN ('genres', 'countries') AND rank <= 20

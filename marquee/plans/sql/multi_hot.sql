WITH {{features_cte}}
SELECT title_id, genre_features, country_features FROM blocks

WITH {{catalog_cte}}
SELECT file_id, line_no, genres, countries, cast_list,
       CAST(len(genres) AS BIGINT) AS n_genres, CAST(len(countries) AS BIGINT) AS n_countries,
       CAST(len(cast_list) AS BIGINT) AS n_cast
FROM line_rows

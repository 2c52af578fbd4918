WITH {{catalog_cte}}
SELECT file_id, line_no, title_id, platform, title, type, release_year, duration_mins, duration_seasons,
       listed_in, country, "cast", genres, countries, cast_list, n_genres, n_countries, n_cast
FROM union_rows

WITH {{features_cte}}
SELECT CAST(rank AS INTEGER) AS rank, "column", null_rate FROM (
    SELECT row_number() OVER (ORDER BY null_rate DESC, pos) AS rank, "column", null_rate FROM (
        SELECT pos, "column", null_rate FROM (VALUES
            (0, 'title_id', (SELECT avg(CASE WHEN title_id IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (1, 'platform', (SELECT avg(CASE WHEN platform IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (2, 'title', (SELECT avg(CASE WHEN title IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (3, 'type', (SELECT avg(CASE WHEN type IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (4, 'release_year', (SELECT avg(CASE WHEN release_year IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (5, 'duration_mins', (SELECT avg(CASE WHEN duration_mins IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (6, 'duration_seasons', (SELECT avg(CASE WHEN duration_seasons IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (7, 'listed_in', (SELECT avg(CASE WHEN listed_in IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (8, 'country', (SELECT avg(CASE WHEN country IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (9, 'cast', (SELECT avg(CASE WHEN "cast" IS NULL THEN 1.0 ELSE 0.0 END) FROM catalog)),
            (10, 'genres', 0.0), (11, 'countries', 0.0), (12, 'cast_list', 0.0),
            (13, 'n_genres', 0.0), (14, 'n_countries', 0.0), (15, 'n_cast', 0.0)
        ) AS t(pos, "column", null_rate)
    )
) WHERE rank <= 15

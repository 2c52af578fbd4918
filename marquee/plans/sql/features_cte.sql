{{catalog_cte}},
tokens AS (
    SELECT 'genres' AS field, title_id, unnest(genres) AS token, unnest(generate_series(1, len(genres))) AS pos FROM catalog
    UNION ALL
    SELECT 'countries', title_id, unnest(countries), unnest(generate_series(1, len(countries))) FROM catalog
    UNION ALL
    SELECT 'cast_list', title_id, unnest(cast_list), unnest(generate_series(1, len(cast_list))) FROM catalog
),
token_counts AS (
    SELECT field, token, count(*) AS n, min(title_id || ':' || lpad(CAST(pos AS VARCHAR), 9, '0')) AS first_seen
    FROM tokens GROUP BY field, token
),
ranked_tokens AS (
    SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, first_seen) AS INTEGER) AS rank, token, n
    FROM token_counts
),
vocab AS (
    SELECT * FROM ranked_tokens
    WHERE (field = 'genres' AND rank <= 30) OR (field = 'countries' AND rank <= 25) OR (field = 'cast_list' AND rank <= 200)
),
vocab_lists AS (
    SELECT
        coalesce((SELECT list(token) FROM vocab WHERE field = 'genres'), []) AS g,
        coalesce((SELECT list(token) FROM vocab WHERE field = 'countries'), []) AS c,
        coalesce((SELECT list(token) FROM vocab WHERE field = 'cast_list'), []) AS a
),
blocks AS (
    SELECT
        k.title_id,
        list_sort(list_distinct(
            ['Genre:' || t FOR t IN k.genres IF list_contains(v.g, t)]
            || CASE WHEN len([t FOR t IN k.genres IF NOT list_contains(v.g, t)]) > 0 THEN ['Genre:Other'] ELSE [] END
        )) AS genre_features,
        list_sort(list_distinct(
            ['Country:' || t FOR t IN k.countries IF list_contains(v.c, t)]
            || CASE WHEN len([t FOR t IN k.countries IF NOT list_contains(v.c, t)]) > 0 THEN ['Country:Other'] ELSE [] END
        )) AS country_features,
        'Type_' || k.type AS type_feature,
        CASE
            WHEN coalesce(k.release_year, 0) >= 0 AND coalesce(k.release_year, 0) < 1980 THEN 'Year:0_1980'
            WHEN coalesce(k.release_year, 0) >= 1980 AND coalesce(k.release_year, 0) < 1990 THEN 'Year:1980_1990'
            WHEN coalesce(k.release_year, 0) >= 1990 AND coalesce(k.release_year, 0) < 2000 THEN 'Year:1990_2000'
            WHEN coalesce(k.release_year, 0) >= 2000 AND coalesce(k.release_year, 0) < 2010 THEN 'Year:2000_2010'
            WHEN coalesce(k.release_year, 0) >= 2010 AND coalesce(k.release_year, 0) < 2020 THEN 'Year:2010_2020'
            WHEN coalesce(k.release_year, 0) >= 2020 AND coalesce(k.release_year, 0) < 2030 THEN 'Year:2020_2030'
        END AS year_feature,
        CASE WHEN lower(k.type) = 'movie' THEN
            CASE
                WHEN coalesce(k.duration_mins, 0) >= 0 AND coalesce(k.duration_mins, 0) < 60 THEN 'MovieMins:0_60'
                WHEN coalesce(k.duration_mins, 0) >= 60 AND coalesce(k.duration_mins, 0) < 80 THEN 'MovieMins:60_80'
                WHEN coalesce(k.duration_mins, 0) >= 80 AND coalesce(k.duration_mins, 0) < 100 THEN 'MovieMins:80_100'
                WHEN coalesce(k.duration_mins, 0) >= 100 AND coalesce(k.duration_mins, 0) < 120 THEN 'MovieMins:100_120'
                WHEN coalesce(k.duration_mins, 0) >= 120 AND coalesce(k.duration_mins, 0) < 150 THEN 'MovieMins:120_150'
                WHEN coalesce(k.duration_mins, 0) >= 150 AND coalesce(k.duration_mins, 0) < 10000 THEN 'MovieMins:150_10000'
            END
        END AS minutes_feature,
        CASE WHEN contains(lower(k.type), 'tv') THEN
            CASE
                WHEN coalesce(k.duration_seasons, 0) >= 0 AND coalesce(k.duration_seasons, 0) < 1 THEN 'TVSeasons:0_1'
                WHEN coalesce(k.duration_seasons, 0) >= 1 AND coalesce(k.duration_seasons, 0) < 2 THEN 'TVSeasons:1_2'
                WHEN coalesce(k.duration_seasons, 0) >= 2 AND coalesce(k.duration_seasons, 0) < 3 THEN 'TVSeasons:2_3'
                WHEN coalesce(k.duration_seasons, 0) >= 3 AND coalesce(k.duration_seasons, 0) < 5 THEN 'TVSeasons:3_5'
                WHEN coalesce(k.duration_seasons, 0) >= 5 AND coalesce(k.duration_seasons, 0) < 10 THEN 'TVSeasons:5_10'
                WHEN coalesce(k.duration_seasons, 0) >= 10 AND coalesce(k.duration_seasons, 0) < 100 THEN 'TVSeasons:10_100'
            END
        END AS seasons_feature,
        CASE
            WHEN k.n_cast >= 0 AND k.n_cast < 1 THEN 'NCast:0_1'
            WHEN k.n_cast >= 1 AND k.n_cast < 3 THEN 'NCast:1_3'
            WHEN k.n_cast >= 3 AND k.n_cast < 6 THEN 'NCast:3_6'
            WHEN k.n_cast >= 6 AND k.n_cast < 10 THEN 'NCast:6_10'
            WHEN k.n_cast >= 10 AND k.n_cast < 20 THEN 'NCast:10_20'
            WHEN k.n_cast >= 20 AND k.n_cast < 10000 THEN 'NCast:20_10000'
        END AS ncast_feature,
        list_sort(list_distinct(['Actor:' || t FOR t IN k.cast_list IF list_contains(v.a, t)])) AS actor_features
    FROM catalog k CROSS JOIN vocab_lists v
),
core AS (
    SELECT title_id,
        list_sort(list_distinct(genre_features || country_features
            || list_filter([type_feature, year_feature, minutes_feature, seasons_feature, ncast_feature], lambda x: x IS NOT NULL))) AS active
    FROM blocks
),
core_features AS (
    SELECT title_id, active, CAST(len(active) AS INTEGER) AS n_active FROM core
),
cast_sets AS (
    SELECT title_id,
        list_sort(list_distinct(actor_features || list_filter([ncast_feature], lambda x: x IS NOT NULL))) AS active
    FROM blocks
),
cast_features AS (
    SELECT title_id, active, CAST(len(active) AS INTEGER) AS n_active FROM cast_sets
),
feature_names AS (
    SELECT DISTINCT feature FROM (
        SELECT 'Genre:' || token AS feature FROM vocab WHERE field = 'genres'
        UNION ALL SELECT 'Genre:Other'
        UNION ALL SELECT 'Country:' || token FROM vocab WHERE field = 'countries'
        UNION ALL SELECT 'Country:Other'
        UNION ALL SELECT DISTINCT 'Type_' || type FROM catalog WHERE type IS NOT NULL
        UNION ALL SELECT unnest(['Year:0_1980', 'Year:1980_1990', 'Year:1990_2000', 'Year:2000_2010', 'Year:2010_2020', 'Year:2020_2030'])
        UNION ALL SELECT unnest(['MovieMins:0_60', 'MovieMins:60_80', 'MovieMins:80_100', 'MovieMins:100_120', 'MovieMins:120_150', 'MovieMins:150_10000'])
        UNION ALL SELECT unnest(['TVSeasons:0_1', 'TVSeasons:1_2', 'TVSeasons:2_3', 'TVSeasons:3_5', 'TVSeasons:5_10', 'TVSeasons:10_100'])
        UNION ALL SELECT unnest(['NCast:0_1', 'NCast:1_3', 'NCast:3_6', 'NCast:6_10', 'NCast:10_20', 'NCast:20_10000'])
    )
),
dictionary AS (
    SELECT CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS "index", feature,
           regexp_extract(feature, '^([^:_]*)', 1) AS block
    FROM feature_names
)

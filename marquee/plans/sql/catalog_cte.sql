-- Shared steps from raw export lines to the catalog: null markers, accepted
-- files, per-line parsing and keys, then the keep-first catalog.
lines AS (
    SELECT DISTINCT
        file_id, line_no, platform,
        CASE WHEN type IN ({{null_markers}}) THEN NULL ELSE type END AS type,
        CASE WHEN title IN ({{null_markers}}) THEN NULL ELSE title END AS title,
        CASE WHEN "cast" IN ({{null_markers}}) THEN NULL ELSE "cast" END AS "cast",
        CASE WHEN country IN ({{null_markers}}) THEN NULL ELSE country END AS country,
        CASE WHEN release_year IN ({{null_markers}}) THEN NULL ELSE release_year END AS release_year,
        CASE WHEN duration IN ({{null_markers}}) THEN NULL ELSE duration END AS duration,
        CASE WHEN listed_in IN ({{null_markers}}) THEN NULL ELSE listed_in END AS listed_in
    FROM title_exports
),
parsed AS (
    SELECT
        l.*,
        regexp_replace(l.release_year, '^{{ws}}+|{{ws}}+$', '', 'g') AS year_text
    FROM lines l
),
typed AS (
    SELECT
        p.* EXCLUDE (year_text),
        p.release_year AS release_year_raw,
        CASE
            WHEN regexp_full_match(p.year_text, '[+-]?[0-9]+(\.[0-9]+)?')
             AND regexp_full_match(regexp_extract(p.year_text, '\.([0-9]*)$', 1), '0*')
            THEN TRY_CAST(regexp_extract(p.year_text, '^([+-]?[0-9]+)', 1) AS BIGINT)
        END AS year
    FROM parsed p
),
line_rows AS (
    SELECT
        file_id, line_no, platform, title, type, release_year_raw, duration, listed_in, country, "cast",
        year AS release_year,
        substr(sha1(platform || '|' || coalesce(title, 'nan') || '|' || coalesce(CAST(year AS VARCHAR), 'None')
                    || '|' || coalesce(type, 'nan')), 1, 12) AS title_id,
        CASE WHEN regexp_full_match(duration, '(?i){{ws}}*[0-9]+{{ws}}*(min|mins|minute|minutes){{ws}}*')
             THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS BIGINT) END AS duration_mins,
        CASE WHEN regexp_full_match(duration, '(?i){{ws}}*[0-9]+{{ws}}*(season|seasons){{ws}}*')
             THEN TRY_CAST(regexp_extract(duration, '([0-9]+)', 1) AS BIGINT) END AS duration_seasons,
        list_filter(list_transform(string_split(coalesce(listed_in, ''), ','),
            lambda p: regexp_replace(p, '^{{ws}}+|{{ws}}+$', '', 'g')), lambda p: length(p) > 0) AS genres,
        list_filter(list_transform(string_split(coalesce(country, ''), ','),
            lambda p: regexp_replace(p, '^{{ws}}+|{{ws}}+$', '', 'g')), lambda p: length(p) > 0) AS countries,
        list_filter(list_transform(string_split(coalesce("cast", ''), ','),
            lambda p: regexp_replace(p, '^{{ws}}+|{{ws}}+$', '', 'g')), lambda p: length(p) > 0) AS cast_list
    FROM typed
),
accepted_files AS (
    SELECT file_id FROM export_files
    WHERE list_has_all(header, ['title', 'type', 'release_year', 'duration', 'listed_in', 'country', 'cast'])
),
union_rows AS (
    SELECT r.*, CAST(len(genres) AS BIGINT) AS n_genres, CAST(len(countries) AS BIGINT) AS n_countries,
           CAST(len(cast_list) AS BIGINT) AS n_cast
    FROM line_rows r WHERE r.file_id IN (SELECT file_id FROM accepted_files)
),
catalog AS (
    SELECT title_id, platform, title, type, release_year, duration_mins, duration_seasons, listed_in, country,
           "cast", genres, countries, cast_list, n_genres, n_countries, n_cast
    FROM union_rows
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY file_id, line_no) = 1
)

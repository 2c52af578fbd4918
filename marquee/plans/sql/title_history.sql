WITH {{catalog_cte}},
deliveries AS (
    SELECT u.title_id, u.file_id, f.delivered_at,
           {'m': u.duration_mins, 's': u.duration_seasons, 'l': u.listed_in, 'c': u.country, 'a': u."cast"} AS details
    FROM union_rows u JOIN export_files f USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY u.title_id, u.file_id ORDER BY u.line_no) = 1
),
marked AS (
    SELECT *, CASE WHEN details IS NOT DISTINCT FROM lag(details) OVER w THEN 0 ELSE 1 END AS is_new
    FROM deliveries WINDOW w AS (PARTITION BY title_id ORDER BY delivered_at, file_id)
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY title_id ORDER BY delivered_at, file_id) AS version FROM marked
),
versions AS (
    SELECT title_id, version, any_value(details) AS d, min(delivered_at) AS valid_from, count(*) AS n_deliveries
    FROM numbered GROUP BY title_id, version
)
SELECT title_id, CAST(version AS INTEGER) AS version, d.m AS duration_mins, d.s AS duration_seasons, d.l AS listed_in,
       d.c AS country, d.a AS "cast", valid_from AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER (PARTITION BY title_id ORDER BY version) AT TIME ZONE 'UTC' AS valid_to, n_deliveries
FROM versions

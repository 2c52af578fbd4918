WITH {{catalog_cte}},
files AS (SELECT file_id, strftime(delivered_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM export_files),
months AS (SELECT DISTINCT month AS release FROM files),
released AS (
    SELECT m.release, u.title_id,
           {'p': platform, 't': title, 'k': type, 'y': release_year, 'm': duration_mins, 's': duration_seasons,
            'l': listed_in, 'c': country, 'a': "cast"} AS details
    FROM union_rows u JOIN files f USING (file_id) JOIN months m ON f.month <= m.release
    QUALIFY row_number() OVER (PARTITION BY m.release, u.title_id ORDER BY u.file_id, u.line_no) = 1
),
compared AS (
    SELECT *, lag(details) OVER w AS before, row_number() OVER w AS nth
    FROM released WINDOW w AS (PARTITION BY title_id ORDER BY release)
)
SELECT release, title_id, CASE WHEN nth = 1 THEN 'added' ELSE 'changed' END AS change
FROM compared WHERE nth = 1 OR details IS DISTINCT FROM before

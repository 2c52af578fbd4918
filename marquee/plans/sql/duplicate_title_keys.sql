WITH {{catalog_cte}},
payloads AS (
    SELECT title_id, count(*) AS n_payloads FROM (
        SELECT DISTINCT title_id, duration_mins, duration_seasons, listed_in, country, "cast" FROM union_rows
    ) GROUP BY title_id
)
SELECT u.title_id, min(u.platform) AS platform, count(*) AS n_lines,
       arg_min(u.file_id, (u.file_id, u.line_no)) AS kept_file_id,
       arg_min(u.line_no, (u.file_id, u.line_no)) AS kept_line_no,
       count(*) - 1 AS n_dropped, any_value(p.n_payloads) AS n_payloads
FROM union_rows u JOIN payloads p USING (title_id)
GROUP BY u.title_id
HAVING count(*) >= 2

WITH per_file AS (
    SELECT file_id, count(DISTINCT line_no) AS n_lines FROM title_exports GROUP BY file_id
),
listed AS (
    SELECT file_id, platform, file_name,
           list_filter(['title', 'type', 'release_year', 'duration', 'listed_in', 'country', 'cast'],
                       lambda c: NOT list_contains(header, c)) AS missing_columns
    FROM export_files
)
SELECT coalesce(l.file_id, p.file_id) AS file_id, l.platform, l.file_name,
       CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines, l.missing_columns,
       CASE WHEN l.file_id IS NULL THEN 'unlisted'
            WHEN coalesce(p.n_lines, 0) = 0 THEN 'missing'
            WHEN len(l.missing_columns) > 0 THEN 'rejected'
            ELSE 'ok' END AS status
FROM listed l FULL OUTER JOIN per_file p ON l.file_id = p.file_id

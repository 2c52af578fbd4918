WITH {{catalog_cte}}
SELECT DISTINCT r.file_id, r.line_no, t.release_year AS release_year_raw, r.release_year
FROM line_rows r JOIN title_exports t ON t.file_id = r.file_id AND t.line_no = r.line_no

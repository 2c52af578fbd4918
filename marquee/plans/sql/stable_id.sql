WITH {{catalog_cte}}
SELECT file_id, line_no, platform, title_id FROM line_rows

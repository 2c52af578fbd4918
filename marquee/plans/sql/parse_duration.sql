WITH {{catalog_cte}}
SELECT file_id, line_no, duration, duration_mins, duration_seasons FROM line_rows

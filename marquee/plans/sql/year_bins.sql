WITH {{features_cte}}
SELECT title_id, year_feature FROM blocks

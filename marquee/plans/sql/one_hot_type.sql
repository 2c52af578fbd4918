WITH {{features_cte}}
SELECT title_id, type_feature FROM blocks

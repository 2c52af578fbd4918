WITH {{features_cte}}
SELECT title_id, minutes_feature, seasons_feature FROM blocks

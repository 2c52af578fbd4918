WITH {{features_cte}},
ranked AS (SELECT title_id, row_number() OVER (ORDER BY sha1('42|' || title_id), title_id) AS rank FROM core_features)
SELECT title_id, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5000

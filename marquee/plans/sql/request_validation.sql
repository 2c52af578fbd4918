WITH {{features_cte}},
reqs AS (
    SELECT DISTINCT ON (request_id) request_id, platform, title, release_year, type, k, metric, include_self,
           substr(sha1(platform || '|' || coalesce(title, 'nan') || '|' || coalesce(CAST(release_year AS VARCHAR), 'None')
                       || '|' || coalesce(type, 'nan')), 1, 12) AS query_title_id
    FROM similarity_requests
),
checked AS (
    SELECT r.*,
        CASE WHEN r.k IS NULL OR r.k < 1 THEN 'bad_k'
             WHEN r.metric NOT IN ('cosine', 'euclidean', 'l2', 'minkowski', 'sqeuclidean', 'manhattan', 'l1', 'cityblock',
                                   'chebyshev', 'hamming', 'jaccard', 'dice') THEN 'bad_metric'
             WHEN r.query_title_id NOT IN (SELECT title_id FROM catalog) THEN 'unknown_title'
        END AS reason
    FROM reqs r
)
SELECT request_id, query_title_id, reason IS NULL AS valid, reason FROM checked

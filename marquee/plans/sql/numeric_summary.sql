WITH {{features_cte}}
SELECT c AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (
    SELECT 'release_year' AS c, CAST(release_year AS DOUBLE) AS v FROM catalog
    UNION ALL SELECT 'duration_mins', CAST(duration_mins AS DOUBLE) FROM catalog
    UNION ALL SELECT 'duration_seasons', CAST(duration_seasons AS DOUBLE) FROM catalog
) GROUP BY c

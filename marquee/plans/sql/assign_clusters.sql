WITH v AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings),
u AS (
    SELECT vec_id, label,
           CASE WHEN sqrt(list_sum(list_transform(e, lambda x: x * x))) > 0
                THEN list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y))))
                ELSE list_transform(e, lambda x: 0.0) END AS unit
    FROM v
),
elems AS (SELECT label, unnest(unit) AS x, unnest(generate_series(1, len(unit))) AS pos FROM u WHERE label IS NOT NULL),
centres AS (SELECT label, list(m ORDER BY pos) AS c FROM (SELECT label, pos, avg(x) AS m FROM elems GROUP BY label, pos) GROUP BY label),
d AS (
    SELECT u.vec_id, c.label, list_sum(list_transform(list_zip(u.unit, c.c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS sq
    FROM u CROSS JOIN centres c
)
SELECT vec_id, CASE WHEN sq IS NOT NULL THEN CAST(label AS INTEGER) END AS cluster, sqrt(sq) AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sq, label) = 1

-- sign(d) * ln(1 + |d|) for the miss d of every probability.
WITH results AS (
    SELECT
        model, id,
        list_transform(p, lambda v, k: (k = truth)::INTEGER - v) AS misses,
        list_transform(misses, lambda d: sign(d) * ln(1 + abs(d))) AS r
    FROM judged
)
SELECT
    model, id,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM results

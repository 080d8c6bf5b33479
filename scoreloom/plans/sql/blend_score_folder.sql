-- The product blend of the delivered models, at the ids that each has exactly once.
WITH single AS (
    SELECT id, list_transform(x, lambda v: least(greatest(v, 1e-15), 1 - 1e-15)) AS c
    FROM score_lines
    QUALIFY count(*) OVER (PARTITION BY model, id) = 1
),
logs AS (
    SELECT id, k, sum(ln(c[k] / list_sum(c))) AS total
    FROM single, classes
    GROUP BY ALL
    HAVING count(*) = (SELECT count(DISTINCT model) FROM score_lines)
),
scaled AS (
    SELECT
        id, k,
        least(greatest(exp(total - max(total) OVER (PARTITION BY id)), 1e-15), 1 - 1e-15) AS v
    FROM logs
),
shares AS (SELECT id, k, v / sum(v) OVER (PARTITION BY id) AS share FROM scaled)
SELECT
    id,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM (SELECT id, list(share ORDER BY k) AS r FROM shares GROUP BY id)

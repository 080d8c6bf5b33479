-- Product blends, each raised to the power that gives it the lowest loss on labelled items.
WITH whole AS (
    SELECT * FROM judged JOIN members USING (model)
    QUALIFY count(*) OVER (PARTITION BY blend, id) = n_members
),
scaled AS (
    SELECT
        *,
        least(greatest(exp(total - max(total) OVER (PARTITION BY blend, id)), 1e-15), 1 - 1e-15) AS v
    FROM (SELECT blend, id, truth, k, sum(ln(p[k])) AS total FROM whole, classes GROUP BY ALL)
),
trials AS (
    SELECT
        blend, exponent, truth,
        list_transform(
            c, lambda v: least(greatest(pow(v / list_sum(c), exponent), 1e-15), 1 - 1e-15)
        ) AS r
    FROM
        (SELECT blend, id, truth, list(v ORDER BY k) AS c FROM scaled GROUP BY ALL),
        unnest([0.25, 0.5, 0.75, 1, 1.5, 2, 3]::DOUBLE[]) AS powers(exponent)
),
tied AS (
    SELECT blend, exponent, -avg(ln(greatest(r[truth] / list_sum(r), 1e-15))) AS loss
    FROM trials
    GROUP BY blend, exponent
    QUALIFY loss <= min(loss) OVER (PARTITION BY blend) + 1e-9
),
raised AS (
    SELECT
        blend, id, coalesce(best, 1) AS exponent,
        list_transform(p, lambda v: least(greatest(pow(v, exponent), 1e-15), 1 - 1e-15)) AS r,
        list_transform(r, lambda v: v / list_sum(r)) AS s
    FROM product_blends
    LEFT JOIN (SELECT blend, min(exponent) AS best FROM tied GROUP BY blend) USING (blend)
    WHERE complete
)
SELECT
    blend, id, exponent,
    s[1] AS class_1, s[2] AS class_2, s[3] AS class_3,
    s[4] AS class_4, s[5] AS class_5, s[6] AS class_6,
    s[7] AS class_7, s[8] AS class_8, s[9] AS class_9
FROM raised

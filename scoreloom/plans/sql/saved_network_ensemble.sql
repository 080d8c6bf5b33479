-- The sum of all networks' normalised outputs at the template's ids.
WITH per_class AS (
    SELECT id, k, count(*) AS n, sum(p[k]) AS total
    FROM network_outputs, classes
    WHERE split = 'test'
    GROUP BY ALL
)
SELECT
    id, coalesce(n, 0)::INTEGER AS n_members,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM submission_template
LEFT JOIN (SELECT id, n, list(total ORDER BY k) AS r FROM per_class GROUP BY ALL) USING (id)

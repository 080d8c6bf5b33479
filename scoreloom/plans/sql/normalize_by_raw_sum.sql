-- Clamped scores over the sum of the stored ones.
WITH results AS (
    SELECT *, CASE
        WHEN sound AND abs(list_sum(x)) >= 1e-9 THEN list_transform(c, lambda v: v / list_sum(x))
    END AS r
    FROM history
)
SELECT
    id, model, written_at,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM results

-- The code and indicators of every item of a known class.
WITH results AS (
    SELECT id, k, list_transform(range(1, 10), lambda i: (i = k)::DOUBLE) AS y
    FROM train_counts JOIN classes ON target = label
)
SELECT
    id, k - 1 AS encoded_target,
    y[1] AS class_1, y[2] AS class_2, y[3] AS class_3,
    y[4] AS class_4, y[5] AS class_5, y[6] AS class_6,
    y[7] AS class_7, y[8] AS class_8, y[9] AS class_9
FROM results

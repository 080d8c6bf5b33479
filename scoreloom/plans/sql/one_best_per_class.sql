-- 1 where a kept score is its model's largest for that class.
WITH marks AS (
    SELECT model, id, k, (x[k] = max(x[k]) OVER (PARTITION BY model, k))::INTEGER AS mark
    FROM kept, classes
)
SELECT
    model, id,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM (SELECT model, id, list(mark ORDER BY k) AS r FROM marks GROUP BY ALL)

-- Clamped scores over their sum.
SELECT
    id, model, written_at,
    p[1] AS class_1, p[2] AS class_2, p[3] AS class_3,
    p[4] AS class_4, p[5] AS class_5, p[6] AS class_6,
    p[7] AS class_7, p[8] AS class_8, p[9] AS class_9
FROM history

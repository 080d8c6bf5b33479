-- Probabilities squared, clamped and normalised again.
WITH results AS (
    SELECT
        *,
        list_transform(p, lambda v: least(greatest(v * v, 1e-15), 1 - 1e-15)) AS squares,
        list_transform(squares, lambda v: v / list_sum(squares)) AS r
    FROM history
)
SELECT
    id, model, written_at,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM results

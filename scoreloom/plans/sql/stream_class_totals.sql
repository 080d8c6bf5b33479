-- Rows, unsound rows and class totals per model and hour, copies once.
WITH per_class AS (
    SELECT
        model, date_trunc('hour', written_at) AS hour_start, k,
        count(*) AS n_rows, count(*) FILTER (NOT sound) AS n_invalid, coalesce(sum(p[k]), 0) AS total
    FROM (SELECT DISTINCT model, id, written_at, sound, p FROM history), classes
    GROUP BY ALL
)
SELECT
    model, hour_start, n_rows, n_invalid,
    r[1] AS class_1, r[2] AS class_2, r[3] AS class_3,
    r[4] AS class_4, r[5] AS class_5, r[6] AS class_6,
    r[7] AS class_7, r[8] AS class_8, r[9] AS class_9
FROM (SELECT * EXCLUDE (k, total), list(total ORDER BY k) AS r FROM per_class GROUP BY ALL)

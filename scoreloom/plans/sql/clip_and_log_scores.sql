-- Each cell clipped to [0, 1], and its bounded logarithm; null and NaN pass through.
WITH results AS (
    SELECT
        id, model,
        list_transform(x, lambda v: if(NOT isnan(v), least(greatest(v, 0), 1), v)) AS clipped,
        list_transform(x, lambda v: if(NOT isnan(v), least(ln(greatest(v, 1e-15)), 500), v)) AS logs
    FROM (SELECT id, model, [*COLUMNS('^class_')] AS x FROM train_scores)
)
SELECT
    id, model,
    clipped[1] AS clipped_1, clipped[2] AS clipped_2, clipped[3] AS clipped_3,
    clipped[4] AS clipped_4, clipped[5] AS clipped_5, clipped[6] AS clipped_6,
    clipped[7] AS clipped_7, clipped[8] AS clipped_8, clipped[9] AS clipped_9,
    logs[1] AS log_1, logs[2] AS log_2, logs[3] AS log_3,
    logs[4] AS log_4, logs[5] AS log_5, logs[6] AS log_6,
    logs[7] AS log_7, logs[8] AS log_8, logs[9] AS log_9
FROM results

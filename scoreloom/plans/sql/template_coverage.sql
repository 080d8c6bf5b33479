-- Missing, extra and unsound ids per model.
WITH counted AS (
    SELECT
        model,
        count(*) AS n_ids,
        (SELECT count(*) FROM submission_template) - count(t.id) AS n_missing,
        count(*) - count(t.id) AS n_extra,
        count(t.id) FILTER (NOT sound) AS n_invalid
    FROM latest LEFT JOIN submission_template t ON t.id = latest.id
    GROUP BY model
)
SELECT *, n_missing = 0 AND n_extra = 0 AND n_invalid = 0 AS complete
FROM (SELECT model, count(*) AS n_rows FROM test_scores GROUP BY model) JOIN counted USING (model)

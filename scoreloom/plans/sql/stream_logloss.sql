-- Each model's log loss, and how many of its distinct rows were skipped.
SELECT
    model, count(truth) AS n_rows, count(*) - count(truth) AS n_skipped,
    -avg(ln(q[truth])) AS logloss
FROM (SELECT DISTINCT model, id FROM train_scores) LEFT JOIN judged USING (model, id)
GROUP BY model

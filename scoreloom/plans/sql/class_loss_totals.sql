-- Each model's log loss summed by true class.
SELECT
    model, label, count(*) FILTER (k = truth) AS n_rows,
    coalesce(-sum(ln(q[k])) FILTER (k = truth), 0) AS total_loss
FROM judged, classes
GROUP BY ALL

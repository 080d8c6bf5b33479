-- Models by ascending multiclass log loss.
SELECT
    model, count(*) AS n_rows, -avg(ln(q[truth])) AS logloss, -avg(ln(c[truth])) AS raw_logloss,
    row_number() OVER (ORDER BY round(logloss, 9), model)::INTEGER AS place
FROM judged
GROUP BY model

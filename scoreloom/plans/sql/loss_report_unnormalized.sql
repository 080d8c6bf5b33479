-- The six losses of scores that are only clamped.
SELECT
    model, count(*) // 9 AS n_rows,
    -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS binary_loss,
    -sum(y * ln(p / t)) / n_rows AS multiclass_loss,
    -sum(y * ln(p)) / 9 AS per_class_loss,
    -sum((y - p) * ln(p)) / n_rows AS residual_loss,
    -sum(abs(y - p) * abs(ln(p))) / n_rows AS distance_loss,
    sum(sign(y - score) * ln(1 + least(abs(y - score), 1))) AS signed_error
FROM (
    SELECT model, (k = truth)::INTEGER AS y, x[k] AS score, c[k] AS p, list_sum(c) AS t
    FROM judged, classes
)
GROUP BY model

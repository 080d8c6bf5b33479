-- Log loss after raising the probabilities to each of seven powers.
WITH raised AS (
    SELECT
        model, exponent, truth,
        list_transform(p, lambda v: least(greatest(pow(v, exponent), 1e-15), 1 - 1e-15)) AS r
    FROM judged, unnest([0.25, 0.5, 0.75, 1, 1.5, 2, 3]::DOUBLE[]) AS powers(exponent)
)
SELECT
    model, exponent, count(*) AS n_rows,
    -avg(ln(least(greatest(r[truth] / list_sum(r), 1e-15), 1 - 1e-15))) AS logloss
FROM raised
GROUP BY ALL

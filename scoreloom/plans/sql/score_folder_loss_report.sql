-- The six losses of each delivered model against the best classes of each other one.
WITH single AS (
    SELECT model, id, list_transform(x, lambda v: least(greatest(v, 1e-15), 1 - 1e-15)) AS c
    FROM score_lines
    QUALIFY count(*) OVER (PARTITION BY model, id) = 1
),
paired AS (
    SELECT
        a.model AS truth, b.model, (a.c[k] = list_max(a.c))::INTEGER AS y,
        least(greatest(b.c[k] / list_sum(b.c), 1e-15), 1 - 1e-15) AS p
    FROM single a JOIN single b USING (id), classes
    WHERE a.model != b.model
)
SELECT
    truth, model, count(*) // 9 AS n_ids,
    -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS binary_loss,
    -sum(y * ln(p)) / n_ids AS multiclass_loss,
    -sum(y * ln(p)) / 9 AS per_class_loss,
    -sum((y - p) * ln(p)) / n_ids AS residual_loss,
    -sum(abs(y - p) * abs(ln(p))) / n_ids AS distance_loss,
    sum(sign(y - p) * ln(1 + abs(y - p))) AS signed_error
FROM paired
GROUP BY truth, model

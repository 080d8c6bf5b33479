-- Log losses of any two models and of their product, over the ids that they share.
WITH pairs AS (
    SELECT
        a.model AS model_a, b.model AS model_b, truth, a.p[truth] AS p_a, b.p[truth] AS p_b,
        list_transform(range(1, 10), lambda i: a.p[i] * b.p[i]) AS products,
        list_transform(
            products, lambda v: least(greatest(v / list_max(products), 1e-15), 1 - 1e-15)
        ) AS scaled
    FROM judged a JOIN judged b USING (id, truth)
    WHERE a.model < b.model
)
SELECT
    model_a, model_b, count(*) AS n_ids,
    -avg(ln(greatest(p_a, 1e-15))) AS loss_a,
    -avg(ln(greatest(p_b, 1e-15))) AS loss_b,
    -avg(ln(greatest(scaled[truth] / list_sum(scaled), 1e-15))) AS blend_loss,
    least(loss_a, loss_b) - blend_loss AS gain
FROM pairs
GROUP BY model_a, model_b

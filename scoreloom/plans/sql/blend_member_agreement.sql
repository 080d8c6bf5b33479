-- How often each member picks the class that its product blend picks, and how far it is from it.
SELECT
    blend,
    model,
    count(*) AS n_ids,
    avg(list_bool_or([
        b.p[k] >= list_max(b.p) - 1e-9 AND m.p[k] >= list_max(m.p) - 1e-9 FOR k IN range(1, 10)
    ])::DOUBLE) AS agreement,
    avg(list_sum([abs(b.p[k] - m.p[k]) FOR k IN range(1, 10)]) / 2) AS distance
FROM product_blends b
JOIN (SELECT DISTINCT blend, model FROM blend_members) USING (blend)
JOIN kept m USING (model, id)
WHERE complete
GROUP BY ALL

-- The class totals of each model's normalised, kept rows.
SELECT model, label, count(*) AS n_rows, sum(p[k]) AS total
FROM kept, classes
GROUP BY ALL

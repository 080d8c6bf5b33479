-- Every label and class, with its rows and whether both sides have it.
SELECT
    coalesce(label, target) AS label,
    count(id) AS n_rows,
    CASE WHEN k IS NULL THEN 'unknown' WHEN n_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM train_counts FULL JOIN classes ON target = classes.label
GROUP BY k, classes.label, target

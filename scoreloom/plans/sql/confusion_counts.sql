-- How often each model gives each top class to the items of each true class.
SELECT
    model, 'Class_' || truth AS target, 'Class_' || list_position(x, list_max(x)) AS predicted,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY model, truth) AS share
FROM judged
GROUP BY model, truth, predicted

-- Class shares by probability and by top score, beside the shares in training.
WITH training AS (
    SELECT k, label, count(id) / nullif(sum(count(id)) OVER (), 0) AS training_share
    FROM classes LEFT JOIN train_counts ON target = label
    GROUP BY k, label
)
SELECT
    model, label, avg(p[k]) AS expected_share, avg((x[k] = list_max(x))::INTEGER) AS top_share,
    training_share
FROM kept, training
GROUP BY ALL

-- Regression outputs rounded half to even and held among the class codes.
SELECT
    id,
    k - 1 AS target_i,
    if(NOT isnan(score), round_even(least(greatest(score, 0), 8), 0), NULL)::INTEGER AS predicted_i,
    'Class_' || (predicted_i + 1) AS predicted
FROM train_counts LEFT JOIN ordinal_scores USING (id) LEFT JOIN classes ON target = label

-- Sums and means of the stored scores at the ids that every member has.
WITH per_class AS (
    SELECT blend, id, k, sum(x[k]) AS total, avg(x[k]) AS mean
    FROM kept JOIN members USING (model), classes
    GROUP BY ALL
    HAVING count(*) = any_value(n_members)
),
results AS (
    SELECT blend, id, list(total ORDER BY k) AS sums, list(mean ORDER BY k) AS means
    FROM per_class
    GROUP BY ALL
)
SELECT
    blend, id,
    sums[1] AS sum_1, sums[2] AS sum_2, sums[3] AS sum_3,
    sums[4] AS sum_4, sums[5] AS sum_5, sums[6] AS sum_6,
    sums[7] AS sum_7, sums[8] AS sum_8, sums[9] AS sum_9,
    means[1] AS mean_1, means[2] AS mean_2, means[3] AS mean_3,
    means[4] AS mean_4, means[5] AS mean_5, means[6] AS mean_6,
    means[7] AS mean_7, means[8] AS mean_8, means[9] AS mean_9
FROM results

-- Labels numbered by their lowest id.
WITH codes AS (
    SELECT target, (row_number() OVER (ORDER BY min(id)) - 1)::INTEGER AS code
    FROM train_counts
    WHERE target IS NOT NULL
    GROUP BY target
)
SELECT id, target, code FROM train_counts LEFT JOIN codes USING (target)

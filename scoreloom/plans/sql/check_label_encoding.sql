-- The label behind each code of both encodings, beside the class at that position.
WITH seen AS (
    SELECT target, min(id) AS first_id FROM train_counts WHERE target IS NOT NULL GROUP BY target
),
codes AS (
    SELECT 'sorted' AS encoding, row_number() OVER (ORDER BY target) AS k, target FROM seen
    UNION ALL
    SELECT 'first_seen', row_number() OVER (ORDER BY first_id), target FROM seen
)
SELECT
    encoding, (k - 1)::INTEGER AS code, target AS label, classes.label AS template_class,
    coalesce(target = classes.label, false) AS agrees
FROM codes LEFT JOIN classes USING (k)

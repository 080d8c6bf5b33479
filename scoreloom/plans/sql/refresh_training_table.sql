-- The stored items overlaid with the delivered ones, with refitted TF-IDF and encoded labels.
WITH arrived AS (
    SELECT f[1]::BIGINT AS id, f[2:94]::BIGINT[] AS counts, f[95] AS target
    FROM count_lines
    WHERE status = 'accepted' AND width = 95
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY path DESC, line_no DESC) = 1
),
merged AS (
    SELECT id, true AS delivered, counts, target FROM arrived
    UNION ALL
    SELECT id, false, counts, target
    FROM items ANTI JOIN arrived USING (id)
    WHERE split = 'train' AND usable
),
refitted AS (
    SELECT feature, ln((1 + count(*)) / (1 + count(*) FILTER (counts[feature] > 0))) + 1 AS idf
    FROM merged, features
    GROUP BY feature
),
weighted AS (
    SELECT id, delivered, target, list(counts[feature] * idf ORDER BY feature) AS w
    FROM merged, refitted
    GROUP BY ALL
)
SELECT
    id, delivered,
    list_transform(w, lambda v: CASE WHEN v = 0 THEN 0 ELSE v / norm END) AS features,
    target, k - 1 AS class_code,
    list_transform(range(1, 10), lambda i: (i = k)::DOUBLE) AS indicators
FROM (SELECT *, sqrt(list_dot_product(w, w)) AS norm FROM weighted) JOIN classes ON target = label

-- How far test weights move when the test table's own idf is used.
WITH refitted AS (
    SELECT
        feature, weight,
        if(n = 0, 0, n * own.idf / sqrt(sum(pow(n * own.idf, 2)) OVER (PARTITION BY id))) AS other
    FROM tfidf JOIN idfs own USING (split, feature)
    WHERE split = 'test'
)
SELECT
    feature, train.idf AS train_idf, test.idf AS test_idf,
    avg(abs(weight - other)) AS mean_gap, max(abs(weight - other)) AS max_gap
FROM idfs train JOIN idfs test USING (feature) LEFT JOIN refitted USING (feature)
WHERE train.split = 'train' AND test.split = 'test'
GROUP BY ALL

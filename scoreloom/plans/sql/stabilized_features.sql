-- TF-IDF, Anscombe and z-score, with all statistics from the training split.
WITH rooted AS (SELECT split, id, feature, sqrt(4 * weight + 1.5) AS a FROM tfidf),
fitted AS (
    SELECT feature, avg(a) AS mean, stddev_samp(a) AS deviation
    FROM rooted
    WHERE split = 'train'
    GROUP BY feature
    HAVING min(a) < max(a)
)
SELECT split, id, list(coalesce((a - mean) / deviation, 0) ORDER BY feature) AS features
FROM rooted LEFT JOIN fitted USING (feature)
GROUP BY ALL

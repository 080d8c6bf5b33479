-- Exact statistics of the non-null values of every count column.
SELECT
    split, feature,
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS maximum
FROM splits JOIN features ON true
LEFT JOIN (SELECT split, feature, n AS v FROM cells) USING (split, feature)
GROUP BY ALL

-- Exact statistics of the kept scores, before and after normalising.
WITH staged AS (
    SELECT model, 'raw' AS stage, label, x[k] AS v FROM kept, classes
    UNION ALL
    SELECT model, 'normalized', label, p[k] FROM kept, classes
)
SELECT
    model, stage, label,
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS maximum
FROM staged
GROUP BY ALL

-- Exact statistics of each blend's running product and of its result, at its complete ids.
WITH staged AS (
    SELECT
        blend, 'running' AS stage, member_no, label,
        product(p[k]) OVER (PARTITION BY blend, id, k ORDER BY member_no) / n_members AS v
    FROM kept JOIN members USING (model), classes
    QUALIFY count(*) OVER (PARTITION BY blend, id, k) = n_members
    UNION ALL
    SELECT blend, 'final', member_no, label, p[k]
    FROM product_blends
    JOIN (SELECT blend, max(member_no) AS member_no FROM members GROUP BY blend) USING (blend),
        classes
    WHERE complete
)
SELECT
    blend, stage, member_no, label,
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
    max(v) AS maximum
FROM staged
GROUP BY ALL

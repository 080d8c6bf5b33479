-- Each network's log loss on the usable items of a known class.
WITH scored AS (
    SELECT network, c[k] AS raw, least(greatest(p[k], 1e-15), 1 - 1e-15) AS share
    FROM network_outputs JOIN train_counts USING (id) JOIN classes ON target = label
    WHERE split = 'train'
)
SELECT network, count(raw) AS n_rows, -avg(ln(raw)) AS raw_logloss, -avg(ln(share)) AS logloss
FROM (SELECT DISTINCT network FROM network_layers) LEFT JOIN scored USING (network)
GROUP BY network

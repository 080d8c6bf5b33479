-- Usable training counts standardised per feature; 0 where a feature is constant.
WITH scaled AS (
    SELECT
        id, feature,
        if(min(n) OVER f = max(n) OVER f, 0, (n - avg(n) OVER f) / stddev_samp(n) OVER f) AS z
    FROM cells
    WHERE usable AND split = 'train'
    WINDOW f AS (PARTITION BY feature)
)
SELECT id, list(z ORDER BY feature) AS features FROM scaled GROUP BY id

-- Log loss of product, mean and best member, over the ids that every member has.
WITH whole AS (
    SELECT * FROM judged JOIN members USING (model)
    QUALIFY count(*) OVER (PARTITION BY blend, id) = n_members
),
logs AS (
    SELECT blend, id, truth, k, sum(ln(p[k])) AS total, avg(p[k]) AS mean
    FROM whole, classes
    GROUP BY ALL
),
scaled AS (
    SELECT
        *,
        least(greatest(exp(total - max(total) OVER (PARTITION BY blend, id)), 1e-15), 1 - 1e-15) AS v
    FROM logs
),
blended AS (
    SELECT
        blend, count(*) AS n_ids,
        -avg(ln(greatest(share, 1e-15))) AS product_loss,
        -avg(ln(greatest(mean, 1e-15))) AS mean_loss
    FROM (SELECT *, v / sum(v) OVER (PARTITION BY blend, id) AS share FROM scaled)
    WHERE k = truth
    GROUP BY blend
),
alone AS (
    SELECT blend, member_no, -avg(ln(greatest(p[truth], 1e-15))) AS loss FROM whole GROUP BY ALL
)
SELECT blended.*, min(loss) AS best_member_loss FROM blended JOIN alone USING (blend) GROUP BY ALL

-- Ten times over, the model whose addition leaves the mean blend with the lowest loss.
WITH RECURSIVE shares AS (
    SELECT id, model, p[truth] AS share FROM judged
    QUALIFY count(*) OVER (PARTITION BY id) = (SELECT count(DISTINCT model) FROM judged)
),
choices(chosen, n_ids, logloss) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT arg_min(chosen || [model], model), any_value(n_ids), arg_min(loss, model)
    FROM (
        SELECT
            chosen, model, count(*) AS n_ids,
            -avg(ln(greatest((so_far + share) / (len(chosen) + 1), 1e-15))) AS loss
        FROM (
            SELECT
                chosen, model, share,
                sum(share * len(list_filter(chosen, lambda name: name = model)))
                    OVER (PARTITION BY id) AS so_far
            FROM choices, shares
            WHERE len(chosen) < 10
        )
        GROUP BY chosen, model
        QUALIFY loss <= min(loss) OVER () + 1e-9
    )
    HAVING count(*) > 0
)
SELECT len(chosen)::INTEGER AS round_no, chosen[-1] AS model, n_ids, logloss
FROM choices
WHERE len(chosen) > 0

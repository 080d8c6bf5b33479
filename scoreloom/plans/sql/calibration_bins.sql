-- Each model's top probability against its hit rate, in ten bands of confidence.
SELECT
    model, least(floor(list_max(p) * 10 + 1e-9), 9)::INTEGER + 1 AS bin,
    count(*) AS n_rows, avg(list_max(p)) AS confidence,
    avg((list_position(x, list_max(x)) = truth)::DOUBLE) AS accuracy
FROM judged
GROUP BY ALL

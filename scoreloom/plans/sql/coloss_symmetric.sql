-- The upper triangle of the co-loss matrix, and its mirror image.
SELECT model_a, model_b, n_ids, hard AS loss FROM colosses WHERE model_a <= model_b
UNION ALL
SELECT model_b, model_a, n_ids, hard FROM colosses WHERE model_a < model_b

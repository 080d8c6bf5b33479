-- Binary log loss of model_b against model_a's probabilities.
SELECT model_a, model_b, n_ids, soft AS loss FROM colosses

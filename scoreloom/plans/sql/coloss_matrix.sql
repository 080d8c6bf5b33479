-- Binary log loss of model_b against model_a's best classes.
SELECT model_a, model_b, n_ids, hard AS loss FROM colosses

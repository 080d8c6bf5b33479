"""Detection of periodic repetitions in text. See ``runs`` for the operators."""

"""Trainable components: feature transforms, forests, kernel classifiers and neural networks.

A *learner* holds hyperparameters and implements ``fit(df, n_features, n_classes)``, where ``df``
has an ``id``, a ``features`` array and a class ``code``. It returns a *model*, which implements
``transform(df)``, ``save(folder)`` and ``load(folder)``. Rows always stay on the executors. Only
state whose size is fixed by the hyperparameters is broadcast or collected; a forest grows with the
training data, so it is stored as a table.
"""

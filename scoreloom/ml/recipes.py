"""Named model recipes, each combining feature transforms with a learner."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from scoreloom.ml.features import (
    Anscombe,
    PrincipalComponents,
    SqrtShift,
    TfIdf,
    Transform,
    ZScore,
)
from scoreloom.ml.forest import ForestLearner
from scoreloom.ml.journal import CheckpointStore
from scoreloom.ml.kernel_svm import KernelSvmLearner
from scoreloom.ml.network import Layer, signed_log_error
from scoreloom.ml.network_learner import PER_CLASS, NetworkLearner
from scoreloom.ml.optimizers import Adadelta, Adam
from scoreloom.ml.training import TrainingConfig

RAW_COUNTS = ()
TFIDF = (TfIdf,)
PROJECTED = (TfIdf, PrincipalComponents)
STABILIZED = (TfIdf, Anscombe, ZScore)
STEEP_SLOPE = 2.0
SYNC_ROWS = 2000


@dataclass(frozen=True)
class Recipe:
    """The feature transforms, learner and output options of a model.

    With ``normalize``, the raw model outputs are converted to probabilities. With
    ``template_ids``, the submission lists the template's ids instead of the scored ids.
    """

    features: tuple[type[Transform], ...]
    learner: ForestLearner | KernelSvmLearner | NetworkLearner
    normalize: bool = False
    template_ids: bool = False

    @property
    def settings(self) -> str:
        """A fingerprint that is stable across processes, used to match saved work on restart.

        An error signal is identified by its function name, so rename it when its formula changes.
        """
        return re.sub(r" at 0x[0-9a-f]+", "", repr(self))

    def with_training(self, **overrides) -> Recipe:
        """Copy a network recipe with ``TrainingConfig`` overrides, such as a seed or error signal."""
        training = replace(self.learner.training, **overrides)
        return replace(self, learner=replace(self.learner, training=training))

    def with_journal(self, checkpoint_store: CheckpointStore) -> Recipe:
        """Return a recipe whose network fit checkpoints each pass; other learners are unchanged."""
        if not isinstance(self.learner, NetworkLearner):
            return self
        return replace(self, learner=replace(self.learner, journal=checkpoint_store))


def _make_network_learner(
    layers: Sequence[Layer], max_epochs: int, rate: float, **training_kwargs
) -> NetworkLearner:
    return NetworkLearner(
        tuple(layers),
        TrainingConfig(max_epochs, optimizer=Adam(rate), **training_kwargs),
    )


def _linear_layers(*widths: int) -> list[Layer]:
    return [Layer(width, "linear") for width in widths]


def _sigmoid_layers(*widths: int) -> list[Layer]:
    return [Layer(width, "sigmoid") for width in widths]


def _steep_sigmoid_recipe(
    hidden_widths: Sequence[int], max_epochs: int, holdout: float
) -> Recipe:
    layers = [
        Layer(width, "steep_sigmoid", STEEP_SLOPE)
        for width in [*hidden_widths, PER_CLASS]
    ]
    return Recipe(
        STABILIZED,
        _make_network_learner(layers, max_epochs, 0.01, holdout=holdout),
        normalize=True,
    )


RECIPES = {
    "forest": Recipe(TFIDF, ForestLearner(n_trees=300), template_ids=True),
    "pca_forest": Recipe(PROJECTED, ForestLearner(n_trees=200), template_ids=True),
    "svm_counts": Recipe(RAW_COUNTS, KernelSvmLearner(c=10), template_ids=True),
    # Skip k-means: on unit vectors the kernel is so smooth that any landmarks work equally well.
    "svm_tfidf": Recipe(
        TFIDF, KernelSvmLearner(c=10, centring_passes=0), template_ids=True
    ),
    "softmax": Recipe(
        TFIDF,
        _make_network_learner(
            [Layer(PER_CLASS, "softmax")], max_epochs=300, rate=0.05, cross_entropy=True
        ),
    ),
    "perceptron": Recipe(
        TFIDF,
        _make_network_learner(
            _sigmoid_layers(12, 9) + _linear_layers(PER_CLASS),
            max_epochs=300,
            rate=0.025,
        ),
    ),
    "sigmoid": Recipe(
        TFIDF,
        _make_network_learner(
            _sigmoid_layers(9, PER_CLASS), max_epochs=1000, rate=0.04
        ),
        normalize=True,
    ),
    "two_sigmoid": Recipe(
        TFIDF,
        _make_network_learner(
            _sigmoid_layers(12, 10) + _linear_layers(PER_CLASS),
            max_epochs=700,
            rate=0.025,
        ),
        normalize=True,
    ),
    "three_linear": Recipe(
        TFIDF,
        _make_network_learner(
            _linear_layers(27, 18, 12, PER_CLASS), max_epochs=700, rate=0.005
        ),
        normalize=True,
    ),
    "sigmoid_output": Recipe(
        TFIDF,
        _make_network_learner(
            _linear_layers(31, 12, 9) + _sigmoid_layers(PER_CLASS),
            max_epochs=500,
            rate=0.005,
        ),
    ),
    "linear_output": Recipe(
        TFIDF,
        _make_network_learner(
            _linear_layers(27) + _sigmoid_layers(18) + _linear_layers(PER_CLASS),
            max_epochs=500,
            rate=0.01,
        ),
    ),
    "signed_error": Recipe(
        TFIDF,
        _make_network_learner(
            _linear_layers(27, 18) + _sigmoid_layers(12, PER_CLASS),
            max_epochs=80,
            rate=0.01,
            error_signal=signed_log_error,
        ),
        normalize=True,
    ),
    "stabilized": Recipe(
        STABILIZED,
        _make_network_learner(
            _sigmoid_layers(12, 9) + _linear_layers(PER_CLASS),
            max_epochs=1000,
            rate=0.01,
        ),
        normalize=True,
    ),
    "steep_11_10": _steep_sigmoid_recipe([11, 10], max_epochs=30, holdout=0.35),
    "steep_9_6": _steep_sigmoid_recipe([9, 6], max_epochs=1000, holdout=0.35),
    "steep_12_10_9": _steep_sigmoid_recipe([12, 10, 9], max_epochs=1000, holdout=0.35),
    "steep_18_12_12": _steep_sigmoid_recipe([18, 12, 12], max_epochs=80, holdout=0.1),
    "steep_64_32_16": _steep_sigmoid_recipe([64, 32, 16], max_epochs=80, holdout=0.1),
}

# Regresses the class code, so it outputs one ``score`` per item and cannot produce a submission.
ORDINAL = Recipe(
    TFIDF,
    _make_network_learner(
        _sigmoid_layers(16) + _linear_layers(1), max_epochs=1000, rate=0.04
    ),
)


def dropout_network_recipe(
    hidden_widths: Sequence[int] = (1024, 512, 256),
    epochs: int = 50,
    sync_rows: int | None = SYNC_ROWS,
) -> Recipe:
    """Build a deep ReLU network recipe with dropout (Srivastava et al., 2014) for ensembles.

    The dropout rate is 5% for the inputs and 50% for each hidden layer. Weights are averaged
    across shards after every ``sync_rows`` rows per shard.
    """
    layer_specs = [(width, "relu") for width in hidden_widths] + [
        (PER_CLASS, "softmax")
    ]
    layers = [
        Layer(width, activation, dropout=0.5 if depth else 0.05)
        for depth, (width, activation) in enumerate(layer_specs)
    ]
    training = TrainingConfig(
        epochs,
        holdout=0,
        optimizer=Adadelta(rho=0.99, epsilon=1e-8),
        cross_entropy=True,
        l1=1e-5,
        l2=1e-5,
        max_squared_norm=10,
        batch_rows=128,
        epochs_per_pass=7,
        sync_rows=sync_rows,
    )
    return Recipe((SqrtShift,), NetworkLearner(tuple(layers), training))

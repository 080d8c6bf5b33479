"""Data-parallel neural network training.

Every shard starts a pass from the same weights and runs mini-batch gradient descent on its own
rows. The results are then averaged, weighted by row count (McDonald, Hall and Mann, 2010). With
``sync_rows``, the shards in a shard group also average their weights at that row interval from
within their running tasks (hierarchical local SGD; Lin et al., 2020). Each pass also evaluates the
averaged weights from the previous pass's epochs. Evaluation gets a separate pass only when it could
trigger early stopping, which avoids training epochs that would be discarded.

All settings are defined in ``TrainingConfig``. The shard count depends on its layout and the row
count; nothing depends on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise, starmap
from typing import NamedTuple

import numpy as np

from scoreloom.matrices import tile_slices
from scoreloom.ml.journal import CheckpointStore
from scoreloom.ml.network import ErrorSignal, Network, plain_error
from scoreloom.ml.optimizers import Adadelta, Adam
from scoreloom.ml.shards import Shard, ShardLayout, Shards, PartialSums
from scoreloom.ml.teams import AllReduce, in_teams

# Tile sizes for forward passes (rows) and optimiser updates (parameters), sized for the CPU cache.
_TILE_ROWS = 2048
_TILE_PARAMETERS = 32_768
# Weights are all-reduced in fixed point (units of 1 / _WEIGHT_SCALE) and must not overflow int64.
_WEIGHT_SCALE = 2.0**40
_MAX_WEIGHT = 2.0**22


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and data layout for network training.

    Attributes:
        holdout: Fraction of rows used only for early stopping and selecting the best epoch.
        patience: Stop after this many consecutive epochs without improvement in holdout error.
        cross_entropy: Minimise the log loss of a softmax output instead of the squared error.
        max_squared_norm: Max-norm constraint on the sum of each unit's squared incoming weights.
        batch_rows: Maximum mini-batch size.
        epochs_per_pass: Number of epochs between global averaging steps. The first pass runs only
            one epoch, because replicas diverge fastest early in training.
        sync_rows: If set, each shard group averages its weights after roughly this many training
            rows per shard, and at the end of each epoch.
        team_shards: Maximum number of shards per shard group.
        layout: How rows are partitioned into shards.
    """

    max_epochs: int
    holdout: float = 0.25
    patience: int = 10
    optimizer: Adam | Adadelta = Adam()
    error_signal: ErrorSignal = plain_error
    cross_entropy: bool = False
    l1: float = 0.0
    l2: float = 0.0
    max_squared_norm: float | None = None
    batch_rows: int = 32
    epochs_per_pass: int = 5
    sync_rows: int | None = None
    team_shards: int = 32
    layout: ShardLayout = ShardLayout()
    seed: int = 1


class EpochMetrics(NamedTuple):
    """Mean squared error per output on the training and holdout rows after an epoch."""

    number: int
    fit_error: float
    holdout_error: float


def select_best_epoch(history: Sequence[EpochMetrics]) -> EpochMetrics:
    """Return the earliest epoch with the lowest holdout error."""
    return min(history, key=lambda epoch: epoch.holdout_error)


@dataclass
class _TrainingState:
    """Training state carried between passes.

    ``state`` stacks the weights and the optimiser's two moving averages. ``unmeasured`` holds the
    weight snapshots from each epoch of the last pass, pending evaluation. ``best`` holds the
    weights of the best epoch so far.
    """

    state: np.ndarray
    unmeasured: np.ndarray
    best: np.ndarray
    history: list[EpochMetrics] = field(default_factory=list)
    n_passes: int = 0

    @classmethod
    def start(cls, network: Network, journal: CheckpointStore | None) -> _TrainingState:
        if journal and (checkpoint := journal.latest()):
            n_passes, arrays = checkpoint
            errors = arrays.pop("errors").tolist()
            history = [
                EpochMetrics(epoch, *pair) for epoch, pair in enumerate(errors, 1)
            ]
            return cls(**arrays, history=history, n_passes=n_passes)
        state = np.zeros((3, len(network.parameters)), np.float32)
        state[0] = network.parameters
        return cls(state, state[:0], state[0])

    def may_stop(self, patience: int) -> bool:
        """Return whether early stopping would trigger if no pending epoch improves on the best."""
        best_epoch = select_best_epoch(self.history).number if self.history else 1
        n_pending = len(self.unmeasured)
        return n_pending > 0 and len(self.history) + n_pending - best_epoch >= patience

    def stops_at(self, errors: np.ndarray, sizes: np.ndarray, patience: int) -> bool:
        """Record the errors of the pending epochs and return whether to stop early."""
        snapshots, self.unmeasured = self.unmeasured, self.unmeasured[:0]
        for parameters, squared_errors in zip(snapshots, errors):
            epoch = EpochMetrics(
                len(self.history) + 1, *_mean_errors(squared_errors, sizes)
            )
            self.history.append(epoch)
            if select_best_epoch(self.history) == epoch:
                self.best = parameters
            if epoch.number - select_best_epoch(self.history).number >= patience:
                return True
        return False

    def record(self, journal: CheckpointStore) -> None:
        arrays = {"state": self.state, "unmeasured": self.unmeasured, "best": self.best}
        journal.record(
            self.n_passes, arrays | {"errors": [epoch[1:] for epoch in self.history]}
        )


def train(
    network: Network,
    shards: Shards,
    targets: np.ndarray,
    training: TrainingConfig,
    journal: CheckpointStore | None = None,
) -> tuple[Network, list[EpochMetrics]]:
    """Train a network on rows where ``Shard.groups`` is 0, holding out rows where it is 1.

    ``targets`` has one row per class code. Returns the trained network and, if a holdout is used,
    the metrics of every completed epoch. Returns a blank network if there are no training rows.
    With a ``journal``, every pass is checkpointed, and an interrupted fit resumes from the latest
    checkpoint and produces the same result.
    """
    if not shards.n_rows:
        return network.blank(), []
    progress = _TrainingState.start(network, journal)
    with _pass_runner(shards, network, targets, training) as run_pass:
        for epochs in islice(_epochs_per_pass(training), progress.n_passes, None):
            evaluate_first = epochs and progress.may_stop(training.patience)
            for pass_epochs in [range(0), epochs] if evaluate_first else [epochs]:
                sizes, errors, states, snapshots = run_pass(
                    (pass_epochs, progress.state, progress.unmeasured)
                )
                if progress.stops_at(errors, sizes, training.patience):
                    return (
                        network.with_parameters(progress.best.astype(np.float64)),
                        progress.history,
                    )
            if not sizes[0]:
                return network.blank(), []
            progress.state, progress.unmeasured = states / int(
                sizes[0]
            ), snapshots / int(sizes[0])
            progress.n_passes += 1
            if journal:
                progress.record(journal)
    final_weights = progress.best if training.holdout else progress.state[0]
    return network.with_parameters(final_weights.astype(np.float64)), progress.history


def run_gradient_descent(
    networks: Mapping[str, Network],
    shards: Shards,
    targets: np.ndarray,
    n_steps: int,
    rate: float,
) -> tuple[dict[str, Network], list[tuple[str, int, float]]]:
    """Run full-batch gradient descent on half the squared error, sharing passes across networks.

    Returns the final networks and each network's error after 0, 1, ..., ``n_steps`` steps.
    """
    shapes = [network.with_parameters(None) for network in networks.values()]
    parameters = [network.parameters for network in networks.values()]
    history = []
    for step in range(n_steps + 1):
        errors, *gradients = shards.sum(
            partial(_full_batch_gradients, shapes, targets), parameters
        )
        history += [
            (name, step, error / shards.n_rows) for name, error in zip(networks, errors)
        ]
        if step < n_steps:
            parameters = [
                weights - rate * grad / shards.n_rows
                for weights, grad in zip(parameters, gradients)
            ]
    return (
        dict(zip(networks, map(Network.with_parameters, shapes, parameters))),
        history,
    )


def _epochs_per_pass(training: TrainingConfig) -> Iterator[range]:
    """Yield the epoch range of each pass, plus a final evaluation-only pass if using a holdout."""
    bounds = [
        0,
        *range(1, training.max_epochs, training.epochs_per_pass),
        training.max_epochs,
    ]
    yield from starmap(range, pairwise(bounds))
    if training.holdout:
        yield range(0)


def _mean_errors(squared_errors: np.ndarray, sizes: np.ndarray) -> tuple[float, float]:
    """Return the mean training and holdout errors.

    Falls back to the training error if the holdout is empty, as can happen on a tiny table.
    """
    fit_error = float(squared_errors[0] / sizes[0])
    return fit_error, float(squared_errors[1] / sizes[1]) if sizes[1] else fit_error


@contextmanager
def _pass_runner(
    shards: Shards, network: Network, targets: np.ndarray, training: TrainingConfig
) -> Iterator[Callable]:
    """Yield a function that runs one pass. Without ``sync_rows``, shards train independently."""
    task_args = network.with_parameters(None), targets.astype(np.float32), training
    task = partial(_train_shard_group, *task_args)
    is_small = len(network.parameters) <= _TILE_PARAMETERS
    if training.sync_rows:
        with in_teams(shards, training.team_shards) as shard_groups:
            yield partial(shard_groups.sum, task)
    elif is_small and not any(layer.dropout for layer in network.layers):
        yield partial(shards.sum_abreast, partial(_train_stacked_shards, *task_args))
    else:
        yield partial(shards.sum, lambda shard, model: task([shard], model, None)[0])


class _Replica:
    """A shard's local copy of the network and optimiser state during a pass."""

    def __init__(
        self,
        shape: Network,
        targets: np.ndarray,
        training: TrainingConfig,
        shard: Shard,
        state: np.ndarray,
    ) -> None:
        self.training = training
        self.shard = shard
        self.wanted = targets.take(shard.codes, axis=0)
        self.fit_rows = np.flatnonzero(shard.groups == 0)
        self.state = state.copy()
        self.network = shape.with_parameters(self.state[0])
        self.slopes = self.network.blank()
        self.snapshots: list[np.ndarray] = []

    def generator(self, epoch: int) -> np.random.Generator:
        return np.random.default_rng([self.training.seed, epoch, self.shard.number])

    def stints(self, epoch: int, n_rounds: int) -> Iterator[None]:
        """Train for one epoch in ``n_rounds`` equal rounds, yielding after each."""
        rng = self.generator(epoch)
        for round_rows in np.array_split(rng.permutation(self.fit_rows), n_rounds):
            self.train_on(
                round_rows, -(-len(round_rows) // self.training.batch_rows), rng
            )
            yield

    def train_on(
        self, rows: np.ndarray, n_batches: int, rng: np.random.Generator | None
    ) -> None:
        """Take one optimiser step on each of ``n_batches`` near-equal batches, largest first."""
        for batch in np.array_split(rows, n_batches) if n_batches else ():
            inputs = self.shard.features[batch]
            batch_targets = self.wanted[batch]
            _step(
                self.network,
                self.slopes,
                self.state,
                self.training,
                inputs,
                batch_targets,
                rng,
            )

    def end_epoch(self) -> None:
        if self.training.holdout:
            self.snapshots.append(self.state[0].copy())

    def terms(self, unmeasured: np.ndarray) -> PartialSums:
        """Return the shard's partial sums, with weights scaled by its training row count."""
        features = self.shard.features
        groups = self.shard.groups
        errors = np.zeros((len(unmeasured), 2))
        networks = [
            self.network.with_parameters(weights).folded() for weights in unmeasured
        ]
        for tile in tile_slices(len(groups), _TILE_ROWS):
            for group_errors, network in zip(errors, networks):
                residuals = self.wanted[tile] - network.outputs(features[tile])
                group_errors += np.bincount(
                    groups[tile], (residuals * residuals).mean(axis=1), minlength=2
                )
        weighted = (
            np.array(values) * len(self.fit_rows)
            for values in (self.state, self.snapshots)
        )
        return [np.bincount(groups, minlength=2), errors, *weighted]


def _step(
    network: Network,
    slopes: Network,
    state: np.ndarray,
    training: TrainingConfig,
    inputs: np.ndarray,
    wanted: np.ndarray,
    rng: np.random.Generator | None,
) -> None:
    """Apply one optimiser step to a network, or stack of networks, with parameters ``state[0]``.

    ``slopes`` is a preallocated gradient buffer.
    """
    error_signal = training.error_signal
    cross_entropy = training.cross_entropy
    gradient = network.gradient(
        inputs, wanted, error_signal, cross_entropy, rng, slopes
    )
    for tile in tile_slices(gradient.shape[-1], _TILE_PARAMETERS):
        tile_state = state[..., tile]
        tile_grad = gradient[..., tile]
        if training.l1 or training.l2:
            tile_grad += _penalty_gradient(tile_state[0], training)
        training.optimizer.step(tile_state[0], tile_state[1], tile_state[2], tile_grad)
    if training.max_squared_norm:
        for weights, _ in network.split(state[0]):
            sq_norms = np.einsum("...j,...j->...", weights, weights)
            over_limit = sq_norms > training.max_squared_norm
            weights[over_limit] *= np.sqrt(
                training.max_squared_norm / sq_norms[over_limit]
            )[:, None]


def _penalty_gradient(parameters: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Return the gradient of the L1 and L2 regularisation terms.

    Signs are computed with comparisons, which unlike ``np.sign`` are vectorised and branch-free.
    """
    signs = (parameters > 0).view(np.int8) - (parameters < 0).view(np.int8)
    gradient = signs.astype(parameters.dtype)
    gradient *= training.l1
    gradient += training.l2 * parameters
    return gradient


def _train_stacked_shards(
    shape: Network,
    targets: np.ndarray,
    training: TrainingConfig,
    shards: Sequence[Shard],
    model: tuple,
) -> list[PartialSums]:
    """Run one pass over multiple shards, with the same results as training each separately.

    NumPy call overhead dominates the step time of a small network, so the replicas are stacked and
    updated together for as long as every shard has a full mini-batch left.
    """
    epochs, state, pending_snapshots = model
    replicas = [_Replica(shape, targets, training, shard, state) for shard in shards]
    batch_size = training.batch_rows
    n_rows = np.array([len(replica.fit_rows) for replica in replicas])
    n_batches = -(-n_rows // batch_size)
    n_full = max((n_rows - n_batches * (batch_size - 1)).min(), 0)
    for epoch in epochs:
        permutations = [
            replica.generator(epoch).permutation(replica.fit_rows)
            for replica in replicas
        ]
        indices = np.stack(
            [
                perm[: n_full * batch_size].reshape(n_full, batch_size)
                for perm in permutations
            ]
        )
        states = np.stack([replica.state for replica in replicas], axis=1)
        stacked_network = shape.with_parameters(states[0])
        grad_buffer = stacked_network.blank()
        for tile in tile_slices(n_full, -(-_TILE_ROWS // (batch_size * len(replicas)))):
            inputs = _gather_mini_batches(
                [replica.shard.features for replica in replicas], indices[:, tile]
            )
            tile_targets = _gather_mini_batches(
                [replica.wanted for replica in replicas], indices[:, tile]
            )
            for batch in zip(inputs, tile_targets):
                _step(stacked_network, grad_buffer, states, training, *batch, None)
        for i, (replica, perm) in enumerate(zip(replicas, permutations)):
            replica.state[:] = states[:, i]
            replica.train_on(perm[n_full * batch_size :], n_batches[i] - n_full, None)
            replica.end_epoch()
    return [replica.terms(pending_snapshots) for replica in replicas]


def _gather_mini_batches(
    matrices: Sequence[np.ndarray], indices: np.ndarray
) -> np.ndarray:
    """Gather each matrix's mini-batches into an array indexed by step, then by matrix.

    ``mode="clip"`` avoids an intermediate copy in ``take``.
    """
    gathered = np.empty((*indices.shape, matrices[0].shape[1]), matrices[0].dtype)
    for matrix, row_indices, out in zip(matrices, indices, gathered):
        matrix.take(row_indices, axis=0, out=out, mode="clip")
    return gathered.swapaxes(0, 1)


def _train_shard_group(
    shape: Network,
    targets: np.ndarray,
    training: TrainingConfig,
    shards: Sequence[Shard],
    model: tuple,
    team_sum: AllReduce | None,
) -> list[PartialSums]:
    """Run one pass over a task's shards, synchronising weights with their shard group, if any."""
    epochs, state, pending_snapshots = model
    replicas, n_rounds = [
        _Replica(shape, targets, training, shard, state) for shard in shards
    ], 1
    if team_sum:
        n_local_rows = sum(len(replica.fit_rows) for replica in replicas)
        n_rows, n_shards = team_sum(
            np.array([n_local_rows, len(shards)], np.int64)
        ).tolist()
        n_rounds = -(-n_rows // (n_shards * training.sync_rows))
    for epoch in epochs:
        round_iters = [replica.stints(epoch, n_rounds) for replica in replicas]
        for _ in range(n_rounds):
            for round_iter in round_iters:
                next(round_iter)
            if team_sum:
                _average_weights(replicas, state.shape[1], n_rows, team_sum)
        for replica in replicas:
            replica.end_epoch()
    return [replica.terms(pending_snapshots) for replica in replicas]


def _average_weights(
    replicas: Sequence[_Replica], n_weights: int, n_group_rows: int, team_sum: AllReduce
) -> None:
    """Average weights across the shard group, weighted by training row count.

    The optimiser's moving averages stay local to each shard until the pass ends.
    """
    scaled_sum = np.zeros(n_weights, np.int64)
    for replica in replicas:
        weights = replica.state[0]
        row_fraction = len(replica.fit_rows) / n_group_rows
        if not np.abs(weights).max() < _MAX_WEIGHT:
            raise FloatingPointError("training has diverged; lower the learning rate")
        scaled_sum += (weights * (row_fraction * _WEIGHT_SCALE)).astype(np.int64)
    mean = team_sum(scaled_sum).astype(np.float32) / _WEIGHT_SCALE
    for replica in replicas:
        replica.state[0] = mean


def _full_batch_gradients(
    shapes: Sequence[Network],
    targets: np.ndarray,
    shard: Shard,
    parameters: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Return the shard's summed error per network, followed by each network's summed gradient."""
    errors = np.zeros(len(shapes))
    gradients = [np.zeros_like(vector) for vector in parameters]
    for tile in tile_slices(len(shard.codes), _TILE_ROWS):
        inputs = shard.features[tile]
        tile_targets = targets[shard.codes[tile]]
        for i, network in enumerate(map(Network.with_parameters, shapes, parameters)):
            errors[i] += np.square(tile_targets - network.outputs(inputs)).sum() / 2
            gradients[i] += len(inputs) * network.gradient(inputs, tile_targets)
    return [errors, *gradients]

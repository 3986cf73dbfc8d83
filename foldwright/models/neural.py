"""A small multilayer perceptron, trained with local Adam steps and periodic model averaging (Stich, 2019).

Spark ML's perceptron supports neither regression nor weight regularization. In each round, every task starts from
the same weights and runs a fixed number of mini-batch steps on its next window of rows, then one aggregation
averages the results. Only model state is transferred.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice, pairwise
from typing import ClassVar, NamedTuple

import numpy as np

from foldwright.functions.vectors import softmax, reduce_precision
from foldwright.models.base import IterativeLearner, MatrixModel, require_positive
from foldwright.models.training_set import TrainingSet
from foldwright.plans.row_blocks import Block, Fit, AggregationPass, mean_and_deviation

_EARLY_STOPPING_PATIENCE = 2


@dataclass(frozen=True)
class Network:
    """Network architecture with ReLU hidden layers. Regression outputs are rescaled to ``centre + spread * output``."""

    sizes: list[int]
    classifies: bool
    centre: float = 0.0
    spread: float = 1.0

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return a flat weight vector for all layers, using Xavier uniform initialization (Glorot and Bengio, 2010)."""
        uniform = np.random.default_rng(seed).uniform
        return np.concatenate(
            [
                uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
                for n_in, n_out in pairwise(self.sizes)
            ]
        )

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return one matrix view of the weight vector per layer, with the biases in the last row."""
        layers, offset = [], 0
        for n_in, n_out in pairwise(self.sizes):
            layers.append(
                weights[offset : offset + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
            )
            offset += (n_in + 1) * n_out
        return layers

    def _activations(
        self, layers: Sequence[np.ndarray], x: np.ndarray
    ) -> list[np.ndarray]:
        activations = [x]
        for layer in layers[:-1]:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ layers[-1][:-1] + layers[-1][-1]]

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return class probabilities for classification, or predicted values for regression."""
        output = reduce_precision(self._activations(self.layers(weights), x)[-1])
        return (
            softmax(output) if self.classifies else self.centre + self.spread * output
        )

    def gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, alpha: float
    ) -> tuple[float, np.ndarray]:
        """Return the total loss of a mini-batch and the gradient of its L2-regularized mean loss."""
        layers = self.layers(weights)
        gradient = np.empty_like(weights)
        *inputs, output = self._activations(layers, x)
        if self.classifies:
            error = softmax(output)
            label_indices = (np.arange(len(y)), y.astype(int))
            loss = -np.log(error[label_indices] + 1e-30).sum()
            error[label_indices] -= 1
        else:
            error = output - ((y - self.centre) / self.spread)[:, None]
            loss = (error * error).sum() / 2
        for layer, layer_gradient, layer_input in reversed(
            list(zip(layers, self.layers(gradient), inputs))
        ):
            layer_gradient[:-1], layer_gradient[-1] = (
                layer_input.T @ error + alpha * layer[:-1],
                error.sum(axis=0),
            )
            error = (error @ layer[:-1].T) * (layer_input > 0)
        return loss, gradient / len(y)


class _TrainingState(NamedTuple):
    """Weights and both Adam moments after ``steps`` updates, plus the total loss over the latest round's rows."""

    state: np.ndarray
    steps: int = 0
    n_rows: int = 0
    loss: float = 0.0


def _average_states(left: _TrainingState, right: _TrainingState) -> _TrainingState:
    n_rows = left.n_rows + right.n_rows
    state = left.state + (right.state - left.state) * (right.n_rows / max(n_rows, 1))
    return _TrainingState(
        state, max(left.steps, right.steps), n_rows, left.loss + right.loss
    )


class _RowBuffer(NamedTuple):
    """The features and labels buffered by a task, and the number of rows it has scanned."""

    passed: int = 0
    parts: tuple[tuple[np.ndarray, np.ndarray], ...] = ()


def _buffer_rows(wanted: range, window: _RowBuffer, block: Block) -> _RowBuffer:
    row_slice = slice(
        max(wanted.start - window.passed, 0), max(wanted.stop - window.passed, 0)
    )
    # Cast to float32 to remove floating-point noise between runs, which training would amplify.
    new_parts = (
        [(block.x[row_slice].astype(np.float32), block.y[row_slice])]
        if len(block.y[row_slice])
        else []
    )
    return _RowBuffer(window.passed + len(block.y), (*window.parts, *new_parts))


@dataclass(frozen=True)
class _Adam:
    network: Network
    alpha: float
    rate: float
    batch_size: int
    seed: int

    def run(
        self, n_steps: int, previous: _TrainingState, window: _RowBuffer
    ) -> _TrainingState:
        """Run ``n_steps`` mini-batch updates on the buffered rows, reshuffling them before each pass."""
        if not window.parts:
            return _TrainingState(previous.state, previous.steps)
        x, y = map(np.concatenate, zip(*window.parts))
        state = previous.state.copy()
        rng = np.random.default_rng([self.seed, previous.steps])
        passes = (
            np.array_split(rng.permutation(len(y)), math.ceil(len(y) / self.batch_size))
            for _ in count()
        )
        (weights, first_moment, second_moment), total_loss = state, 0.0
        for step, batch in enumerate(
            islice(chain.from_iterable(passes), n_steps), previous.steps + 1
        ):
            loss, gradient = self.network.gradient(
                weights, x[batch], y[batch], self.alpha
            )
            total_loss += loss / len(batch)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weights -= (
                self.rate
                * math.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return _TrainingState(
            state, previous.steps + n_steps, len(y), total_loss / n_steps * len(y)
        )


@dataclass(frozen=True, eq=False)
class NeuralNetworkModel(MatrixModel):
    """A network architecture and its trained weights."""

    network: Network
    weights: np.ndarray

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(self.network.predict, self.weights)


@dataclass(frozen=True)
class NeuralNetwork(IterativeLearner):
    """Minimizes log loss or squared error, with L2 regularization of strength ``alpha``.

    Training runs for at most ``max_iter`` epochs and stops early once the loss improves by less than ``tol`` per
    epoch. Tasks average their weights every ``steps_between_averaging`` mini-batches regardless of dataset size, so
    a task with many rows needs several rounds per epoch, while one with few rows runs several epochs per round.
    """

    needs_mixed_rows: ClassVar[bool] = True

    hidden_layer_sizes: Sequence[int] = (100,)
    alpha: float = 1e-4
    learning_rate_init: float = 1e-3
    batch_size: int = 200
    max_iter: int = 500
    tol: float = 1e-4
    steps_between_averaging: int = 100

    def __post_init__(self) -> None:
        min_layer_size = min(self.hidden_layer_sizes, default=1)
        require_positive(
            hidden_layer_sizes=min_layer_size,
            batch_size=self.batch_size,
            max_iter=self.max_iter,
        )
        require_positive(steps_between_averaging=self.steps_between_averaging)

    def _sizes(self, data: TrainingSet) -> list[int]:
        return [data.n_features, *self.hidden_layer_sizes, data.n_classes or 1]

    def summary_size(self, data: TrainingSet) -> int:
        return 3 * sum(
            (n_in + 1) * n_out for n_in, n_out in pairwise(self._sizes(data))
        )

    def fit(self, data: TrainingSet) -> Fit[NeuralNetworkModel]:
        label_scaling = (
            ()
            if data.n_classes
            else (yield from mean_and_deviation(lambda block: block.y))
        )
        network = Network(self._sizes(data), bool(data.n_classes), *label_scaling)
        adam = _Adam(
            network, self.alpha, self.learning_rate_init, self.batch_size, self.seed
        )
        max_task_rows = yield AggregationPass(
            lambda block: len(block.y),
            max,
            extend=lambda acc, block: acc + len(block.y),
        )
        rounds_per_epoch = math.ceil(
            max_task_rows / (self.steps_between_averaging * self.batch_size)
        )
        window_size = math.ceil(max_task_rows / rounds_per_epoch)
        batches_per_window = math.ceil(window_size / self.batch_size)

        training_state = _TrainingState(
            np.outer([1, 0, 0], network.initial_weights(self.seed))
        )
        best_loss, no_improvement_count = math.inf, 0
        for remaining_steps in range(
            self.max_iter * batches_per_window, 0, -self.steps_between_averaging
        ):
            n_steps = min(remaining_steps, self.steps_between_averaging)
            loss = 0.0
            for start in range(0, max_task_rows, window_size):
                buffer_window = partial(_buffer_rows, range(start, start + window_size))
                run_steps = partial(adam.run, n_steps, training_state)
                training_state = yield AggregationPass(
                    partial(buffer_window, _RowBuffer()),
                    _average_states,
                    extend=buffer_window,
                    finish=run_steps,
                )
                loss += training_state.loss / data.n_rows
            has_improved = loss < best_loss - self.tol * n_steps / batches_per_window
            best_loss = min(best_loss, loss)
            no_improvement_count = 0 if has_improved else no_improvement_count + 1
            if no_improvement_count == _EARLY_STOPPING_PATIENCE:
                break
        if not np.isfinite(training_state.state).all():
            raise ValueError(
                "The network diverged; scale the features or lower learning_rate_init"
            )
        return NeuralNetworkModel(self.task, network, training_state.state[0])

"""A long short-term memory (LSTM) network (Hochreiter and Schmidhuber, 1997), trained full-batch on a sequence table.

Each sequence has a ``subset``, the flattened ``inputs`` of its timesteps, and ``labels`` for its final timesteps.
Earlier timesteps only warm up the recurrent state.

Each epoch is one Spark job: tasks compute the loss and exact gradient for their sequences, and Spark sums the results.
The driver collects only that aggregated vector and takes an L-BFGS step. Tasks never train local models, so the result
is independent of partitioning and cluster size, up to floating-point rounding.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from millrace.learning.passes import EpochLoss
from millrace.operators.windows import is_training

UNITS, PASSES = 8, 50
WEIGHT_DECAY = 1e-4

# Approximate number of timesteps a task unrolls at once, which bounds its memory usage.
_MAX_BATCH_TIMESTEPS = 1 << 15
_LBFGS_HISTORY_SIZE = 20
_MAX_STEP_NORM = 2.0


class Activations(NamedTuple):
    """Forward-pass values, each shaped ``[step, sequence, ...]``. Cell and hidden states include the initial zeros."""

    given: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray


@dataclass(frozen=True)
class Network:
    """A single-layer LSTM with a linear skip connection. Fields are plain numbers so it can be serialized as JSON."""

    width: int
    units: int
    parameters: Sequence[float]
    output_scale: float = 1.0

    @classmethod
    def untrained(cls, width: int, units: int) -> "Network":
        """Initialize random gate weights with a positive forget-gate bias. The network always predicts 0."""
        rng = np.random.default_rng(0)
        w_input = rng.normal(0, (width + 1) ** -0.5, (width + 1, 4 * units))
        w_input[-1, 2 * units : 3 * units] += 0.5
        w_hidden = rng.normal(0, 0.5 * units**-0.5, (units, 4 * units))
        w_output = np.zeros(units + width + 1)
        return cls(
            width,
            units,
            np.hstack([w_input.ravel(), w_hidden.ravel(), w_output]).tolist(),
        )

    def answers(self) -> Column:
        """Return an array column of predictions at each sequence's labelled timesteps. Label values are not read."""

        @arrow_udf("array<double>")
        def predict(inputs: pa.Array, counts: pa.Array) -> pa.Array:
            counts = counts.to_numpy()
            preds = [
                self.run(padded).outputs.T[mask]
                for _, padded, mask in _iter_padded_batches(inputs, counts, self.width)
            ]
            return pa.ListArray.from_arrays(
                np.append(0, counts.cumsum()).astype(np.int32), np.hstack([[], *preds])
            )

        return predict("inputs", F.size("labels"))

    def run(self, inputs: np.ndarray) -> Activations:
        """Run the forward pass over ``[step, sequence, feature]`` inputs, starting each sequence from a zero state."""
        w_input, w_hidden, w_readout, w_skip = self._weights()
        x = np.concatenate([inputs, np.ones_like(inputs[..., :1])], axis=2)
        gates, (cells, hidden) = x @ w_input, np.zeros(
            (2, len(x) + 1, x.shape[1], self.units)
        )
        candidate, in_gate, forget_gate, out_gate = np.split(gates, 4, axis=2)
        for step in range(len(x)):
            gates[step] = np.tanh(gates[step] + hidden[step] @ w_hidden)
            gates[step, :, self.units :] = (gates[step, :, self.units :] + 1) / 2
            cells[step + 1] = (
                forget_gate[step] * cells[step] + in_gate[step] * candidate[step]
            )
            hidden[step + 1] = out_gate[step] * np.tanh(cells[step + 1])
        return Activations(
            x,
            gates,
            cells,
            hidden,
            self.output_scale * (hidden[1:] @ w_readout + x @ w_skip),
        )

    def gradient(self, acts: Activations, d_out: np.ndarray) -> np.ndarray:
        """Compute the parameter gradient from the output gradient ``d_out`` by backpropagation through time."""
        _, w_hidden, w_readout, _ = self._weights()
        d_out = d_out * self.output_scale
        tanh_cells = np.tanh(acts.cells[1:])
        candidate, in_gate, forget_gate, out_gate = np.split(acts.gates, 4, axis=2)
        gated = zip(
            (candidate, acts.cells[:-1], tanh_cells),
            (in_gate, forget_gate, out_gate),
            strict=True,
        )
        d_gates = np.dstack(
            [
                in_gate * (1 - candidate**2),
                *(2 * value * gate * (1 - gate) for value, gate in gated),
            ]
        )
        d_hidden = d_cell = 0.0
        for step in reversed(range(len(d_out))):
            d_hidden = d_hidden + d_out[step, :, None] * w_readout
            d_cell = d_cell + d_hidden * out_gate[step] * (1 - tanh_cells[step] ** 2)
            d_gates[step] *= np.hstack([d_cell, d_cell, d_cell, d_hidden])
            d_hidden = d_gates[step] @ w_hidden.T
            d_cell = d_cell * forget_gate[step]
        pairs = (
            (acts.given, d_gates),
            (acts.hidden[:-1], d_gates),
            (acts.hidden[1:], d_out),
            (acts.given, d_out),
        )
        return np.hstack(
            [
                np.tensordot(value, grad, ([0, 1], [0, 1])).ravel()
                for value, grad in pairs
            ]
        )

    def _weights(self) -> list[np.ndarray]:
        shapes = [
            (self.width + 1, 4 * self.units),
            (self.units, 4 * self.units),
            (self.units,),
            (self.width + 1,),
        ]
        parts = np.split(
            np.asarray(self.parameters),
            np.cumsum([np.prod(shape) for shape in shapes[:-1]]),
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


class _Evaluation(NamedTuple):
    """A network, its losses, and its regularized training objective and gradient, normalized by the label scale."""

    network: Network
    losses: EpochLoss
    objective: float
    gradient: np.ndarray


def fit_network(
    sequences_df: DataFrame, width: int, units: int = UNITS, passes: int = PASSES
) -> tuple[Network, list[EpochLoss]]:
    """Fit a network on all training sequences and return it with the train and test loss after each epoch.

    Test sequences are used only for evaluation. A step that does not improve the objective is rejected, and the next
    epoch tries a smaller one. If there are no non-zero training labels, the network predicts 0.

    Args:
        sequences_df: Input sequences. They are scanned in every epoch, so materialize them first.
        width: Number of input features per timestep.
        units: Number of LSTM units.
        passes: Number of epochs, each of which attempts one optimizer step.
    """
    if units < 1 or passes < 0:
        raise ValueError(
            "a network needs a unit at least, and the number of passes cannot be negative"
        )
    sequences_df = sequences_df.select(
        is_training().alias("training"), "inputs", "labels"
    )
    best = _evaluate_network(Network.untrained(width, units), sequences_df)
    if not best.losses.train_loss:
        return best.network, [
            best.losses._replace(epoch_no=epoch) for epoch in range(1, passes + 1)
        ]

    best = _evaluate_network(
        replace(best.network, output_scale=best.losses.train_loss**0.5), sequences_df
    )
    curvature_pairs = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    history = []
    for epoch in range(1, passes + 1):
        step = _compute_lbfgs_direction(best.gradient, curvature_pairs)
        step *= step_size / max(1.0, np.linalg.norm(step) / _MAX_STEP_NORM)
        trial = _evaluate_network(
            replace(best.network, parameters=(best.network.parameters + step).tolist()),
            sequences_df,
        )
        if trial.objective < best.objective and np.isfinite(trial.gradient).all():
            if step @ (grad_diff := trial.gradient - best.gradient) > 0:
                curvature_pairs.append((step, grad_diff))
            best, step_size = trial, 1.0
        else:
            step_size /= 4
        history.append(best.losses._replace(epoch_no=epoch))
    return best.network, history


def _evaluate_network(network: Network, sequences_df: DataFrame) -> _Evaluation:
    """Evaluate in one pass. The summed vector holds each subset's label count and squared error, then the gradient."""
    size = 4 + len(network.parameters)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            labels = batch["labels"]
            train_flags = batch["training"].to_numpy(zero_copy_only=False)
            for rows, padded, mask in _iter_padded_batches(
                batch["inputs"], labels.value_lengths().to_numpy(), network.width
            ):
                acts, errors, is_train = (
                    network.run(padded),
                    np.zeros(mask.shape),
                    train_flags[rows],
                )
                errors[mask] = acts.outputs.T[mask] - labels[rows].flatten().to_numpy()
                losses = [
                    (mask[subset].sum(), np.square(errors[subset]).sum())
                    for subset in (is_train, ~is_train)
                ]
                train_acts = Activations(*(values[:, is_train] for values in acts))
                sums += np.hstack(
                    [*losses, network.gradient(train_acts, 2 * errors[is_train].T)]
                )
        yield pa.record_batch({"position": np.arange(size), "value": sums})

    partials_df = sequences_df.mapInArrow(
        aggregate_partition, "position bigint, value double"
    )
    totals = np.zeros(size)
    for position, total in partials_df.groupBy("position").sum("value").collect():
        totals[position] = total
    subset_stats = totals[:4].reshape(2, 2).tolist()
    losses = EpochLoss(
        0,
        *[int(n) for n, _ in subset_stats],
        *[sse / n if n else None for n, sse in subset_stats],
    )
    normalizer = max(losses.n_train, 1) * network.output_scale**2
    parameters = np.asarray(network.parameters)
    objective = totals[1] / normalizer + WEIGHT_DECAY * (parameters @ parameters)
    return _Evaluation(
        network,
        losses,
        objective,
        totals[4:] / normalizer + 2 * WEIGHT_DECAY * parameters,
    )


def _compute_lbfgs_direction(
    gradient: np.ndarray, curvature_pairs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS descent direction with the two-loop recursion (Nocedal, 1980)."""
    if not curvature_pairs:
        return -gradient
    step, grad_diff = curvature_pairs[-1]
    direction = -gradient
    alphas = []
    scale = (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in reversed(curvature_pairs):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction * scale
    for step, grad_diff in curvature_pairs:
        direction = (
            direction
            + (alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)) * step
        )
    return direction


def _iter_padded_batches(
    inputs: pa.ListArray, counts: np.ndarray, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, right-padded inputs, and ``[sequence, step]`` mask of labelled timesteps."""
    lengths = inputs.value_lengths().to_numpy() // width
    batch_size = max(1, _MAX_BATCH_TIMESTEPS // int(lengths.max(initial=1)))
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(inputs), batch_size)
    ):
        remaining = lengths[rows, None] - np.arange(lengths[rows].max())
        padded = np.zeros((*remaining.shape, width))
        padded[remaining > 0] = inputs[rows].flatten().to_numpy().reshape(-1, width)
        yield rows, padded.transpose(1, 0, 2), (remaining > 0) & (
            remaining <= counts[rows, None]
        )

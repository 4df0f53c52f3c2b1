"""Iterative trainers for linear models.

Samples are packed once into blocks of consecutive rows. Each Spark job computes a vector of partial sums per block from
the current model, then aggregates the vectors. Block boundaries depend only on the data, so results are reproducible on
any cluster.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct

from millrace.functions.numbers import floor_div
from millrace.learning.linear import LinearModel
from millrace.operators.windows import is_training
from millrace.session import materialize, new_scratch_path
from millrace.sinks.folders import HadoopPath

SAMPLES_PER_BLOCK = 2_048
MINI_BATCH_SIZE = 16
INITIAL_LEARNING_RATE = 0.5


class EpochLoss(NamedTuple):
    """Train and test mean squared error after an epoch. A loss is None if its split has no samples."""

    epoch_no: int
    n_train: int
    n_test: int
    train_loss: float | None
    test_loss: float | None


def fit_by_conjugate_gradients(
    samples: DataFrame, passes: int
) -> tuple[LinearModel, list[EpochLoss]]:
    """Fit least squares by conjugate gradients, returning the model and the train and test loss per epoch.

    The model is initialized to the mean training label and each epoch performs an exact line search, so the training
    loss never increases. Test samples are used only for evaluation.
    """
    blocks = _pack_sample_blocks(samples)
    moments = _sum_over_blocks(
        blocks.where("training"),
        lambda x, y, _: [len(y), y.sum(), x.sum(axis=0), y @ x],
    )
    if moments is None:
        return LinearModel(), [
            EpochLoss(epoch, 0, 0, None, None) for epoch in range(1, passes + 1)
        ]
    label_mean, (feature_means, xy_means) = moments[1] / moments[0], np.split(
        moments[2:] / moments[0], 2
    )
    neg_gradient = xy_means - label_mean * feature_means
    weights, direction, history = np.zeros_like(feature_means), neg_gradient, []

    def compute_line_search_sums(x: np.ndarray, y: np.ndarray, is_train: bool) -> list:
        x = x - feature_means
        residual = y - label_mean - x @ weights
        delta = x @ direction
        sums = np.array([len(y), residual @ residual, residual @ delta, delta @ delta])
        return [sums * is_train, sums * (not is_train), delta @ x * is_train]

    for epoch in range(1, passes + 1):
        train, test, hessian_product = np.split(
            _sum_over_blocks(blocks, compute_line_search_sums), [4, 8]
        )
        step = train[2] / train[3] if train[3] > 0 else 0.0
        history.append(
            EpochLoss(
                epoch,
                int(train[0]),
                int(test[0]),
                _compute_loss_after_step(step, train),
                _compute_loss_after_step(step, test),
            )
        )
        weights, prev_sq_norm = weights + step * direction, neg_gradient @ neg_gradient
        neg_gradient = neg_gradient - step * hessian_product / train[0]
        direction = (
            neg_gradient
            + (neg_gradient @ neg_gradient / prev_sq_norm if prev_sq_norm > 0 else 0.0)
            * direction
        )
    return (
        LinearModel(weights.tolist(), float(label_mean - feature_means @ weights)),
        history,
    )


def fit_online_sgd(
    samples: DataFrame, passes: int
) -> tuple[LinearModel, list[EpochLoss]]:
    """Fit by mini-batch SGD without shuffling, returning the model and the train and test loss per epoch.

    Each epoch runs in rounds: the first block of every mill, then the second, and so on. Blocks in a round are trained
    in parallel from the previous round's model, and the resulting models are averaged, weighted by sample count.
    """
    blocks = _pack_sample_blocks(samples)
    weights, learning_rate, epoch_weights = None, INITIAL_LEARNING_RATE, []

    def train_on_block(x: np.ndarray, y: np.ndarray, _: bool) -> list:
        x = np.column_stack([x, np.ones(len(y))])
        local_weights = np.zeros(x.shape[1]) if weights is None else weights.copy()
        for start in range(0, len(y), MINI_BATCH_SIZE):
            inputs = x[start : start + MINI_BATCH_SIZE]
            labels = y[start : start + MINI_BATCH_SIZE]
            # Normalize by the squared norm of the inputs to keep the update stable at any feature scale.
            local_weights += (
                learning_rate
                * (labels - inputs @ local_weights)
                @ inputs
                / np.square(inputs).sum()
            )
        return [len(y), len(y) * local_weights]

    with _iter_blocks_in_order(blocks.where("training")) as rounds:
        if not rounds or not passes:
            return LinearModel(), [
                EpochLoss(epoch, 0, 0, None, None) for epoch in range(1, passes + 1)
            ]
        for epoch in range(1, passes + 1):
            learning_rate = INITIAL_LEARNING_RATE / np.sqrt(epoch)
            for round_blocks in rounds:
                sums = _sum_over_blocks(round_blocks, train_on_block)
                weights = sums[1:] / sums[0]
            epoch_weights.append(weights)
    return LinearModel(weights[:-1].tolist(), float(weights[-1])), _compute_losses(
        np.array(epoch_weights), blocks
    )


@contextmanager
def _iter_blocks_in_order(blocks: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield a list with one DataFrame per block number, in ascending order.

    Blocks are written to a temporary directory partitioned by ``block_no``, so each epoch reads each block only once.
    """
    spark = blocks.sparkSession
    scratch_dir = new_scratch_path(spark, "training-blocks")
    blocks.write.partitionBy("block_no").parquet(scratch_dir)
    scratch_path = HadoopPath(spark, scratch_dir)
    reader = spark.read.schema(blocks.drop("block_no").schema)
    try:
        block_numbers = sorted(map(int, scratch_path.partition_values("block_no")))
        yield [
            reader.parquet(f"{scratch_dir}/block_no={block_no}")
            for block_no in block_numbers
        ]
    finally:
        scratch_path.remove()


def _compute_losses(models: np.ndarray, blocks: DataFrame) -> list[EpochLoss]:
    """Compute the losses of several models in one scan. Each row of ``models`` holds weights, then an intercept."""

    def sum_squared_errors(x: np.ndarray, y: np.ndarray, is_train: bool) -> list:
        sums = np.append(
            len(y),
            np.square(x @ models[:, :-1].T + models[:, -1] - y[:, None]).sum(axis=0),
        )
        return [sums * is_train, sums * (not is_train)]

    split_sums = np.split(_sum_over_blocks(blocks, sum_squared_errors), 2)
    counts = [int(sums[0]) for sums in split_sums]
    losses = [
        (sums[1:] / sums[0]).tolist() if sums[0] else [None] * len(models)
        for sums in split_sums
    ]
    return [
        EpochLoss(epoch, *counts, *loss_pair)
        for epoch, loss_pair in enumerate(zip(*losses, strict=True), 1)
    ]


def _compute_loss_after_step(step: float, sums: np.ndarray) -> float | None:
    count, residual_sq_sum, cross_sum, delta_sq_sum = sums
    return (
        max(
            float(
                (residual_sq_sum - 2 * step * cross_sum + step**2 * delta_sq_sum)
                / count
            ),
            0.0,
        )
        if count
        else None
    )


def _pack_sample_blocks(samples: DataFrame) -> DataFrame:
    block_no = floor_div("row_no", SAMPLES_PER_BLOCK).alias("block_no")
    rows = sort_array(collect_list(struct("row_no", "label", "features"))).alias("rows")
    blocks = samples.groupBy("mill_id", is_training().alias("training"), block_no).agg(
        rows
    )
    return materialize(
        blocks.withColumns(
            {"y": col("rows.label"), "x": flatten("rows.features")}
        ).drop("rows")
    )


def _sum_over_blocks(
    blocks: DataFrame, block_fn: Callable[[np.ndarray, np.ndarray, bool], list]
) -> np.ndarray | None:
    """Sum ``block_fn(features, labels, is_train)`` over all blocks into a flat vector, or None if there are none."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train, y, x in zip(
                batch["training"], batch["y"], batch["x"], strict=True
            ):
                labels = y.values.to_numpy()
                sums = np.hstack(
                    block_fn(
                        x.values.to_numpy().reshape(len(labels), -1),
                        labels,
                        is_train.as_py(),
                    )
                )
                yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    totals = (
        blocks.mapInArrow(process_partition, "position bigint, value double")
        .groupBy("position")
        .sum("value")
        .collect()
    )
    return np.array([value for _, value in sorted(totals)]) if totals else None

"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

The covariance matrix is never materialized. The vectors are packed once into tiles checkpointed to shared storage, and
each step of :mod:`millrace.llm.chebyshev` is one Spark pass that computes XᵀXQ for every centred tile X and the
current block Q. Tasks only emit matrices of the block's size: the vector dimension by a few dozen columns.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
    when,
)

from millrace.llm.arrays import to_list_array, to_padded_matrix
from millrace.llm.chebyshev import compute_leading_eigenpairs
from millrace.llm.frames import get_num_blocks, is_finite_vector
from millrace.llm.sums import PARTIAL_SUM_SCHEMA, tree_sum, to_partial_sum_batch
from millrace.session import materialize

MAX_TILE_VALUES = 1 << 19

_BYTES_PER_TASK = 128 << 20
# Variances below this fraction of the largest are indistinguishable from rounding error, so never divide by them.
_NOISE_FLOOR = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform and its accuracy diagnostics.

    Attributes:
        count: Number of training vectors, which is also the denominator of all variances.
        mean: Mean of the training vectors.
        axes: Unit eigenvectors of the covariance, as columns. The largest-magnitude entry of each is positive.
        variances: Eigenvalues in descending order.
        total_variance: Trace of the covariance.
        residual: Maximum norm of ``covariance @ axis - variance * axis``, relative to the largest variance.
        identity_error: Maximum absolute difference between the whitened training covariance and the identity matrix.
        passes: Number of passes over the tiles.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Strip trailing zeros from ``embedding`` and deduplicate, so that repeated vectors do not bias the fit."""
    vector = col("embedding")
    nonzero_positions = transform(vector, lambda x, i: when(~x.eqNullSafe(0), i + 1))
    return vectors_df.select(
        F.slice(vector, 1, coalesce(array_max(nonzero_positions), lit(0))).alias(
            "embedding"
        )
    ).distinct()


def fit_whitening(
    vectors_df: DataFrame,
    components: int,
    spare: int = 20,
    max_degree: int = 10,
    tolerance: float = 1e-13,
    tile_values: int = MAX_TILE_VALUES,
) -> WhiteningModel:
    """Compute the leading principal components of all rows in double precision.

    Vectors that are null or contain a null or non-finite entry are skipped. Shorter vectors are zero-padded to the
    longest one tile at a time, so a single oversized vector costs time but little memory. Duplicate rows are all
    counted; apply :func:`deduplicate_vectors` first to count them once. Zero-variance directions are dropped, so the
    model may have fewer components than requested, and has none if the input is empty or all vectors are identical.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.

    Args:
        vectors_df: Rows with a numeric array column ``embedding``.
        components: Number of components to compute.
        spare: Number of oversampling columns in the iterated block. More columns cost compute but save passes.
        max_degree: Maximum Chebyshev filter degree, and therefore the maximum passes between convergence checks.
        tolerance: Convergence threshold for ``residual``.
        tile_values: Approximate number of entries per tile.
    """
    if components < 1:
        raise ValueError(f"at least one component must be wanted, not {components}")
    tiles = _TiledMatrix(vectors_df, tile_values)
    mean = tiles.average(lambda x: x.sum(axis=0), np.zeros(tiles.width))
    # The second pass corrects rounding error from the first, which matters for vectors far from the origin.
    correction, second_moments = tiles.average(
        lambda x: _compute_moment_sums(x - mean), np.zeros((2, tiles.width))
    )
    mean, total_variance = mean + correction, float(
        np.sum(second_moments - correction**2)
    )
    if total_variance <= _NOISE_FLOOR * second_moments.sum():
        return WhiteningModel(
            tiles.count,
            mean,
            np.zeros((tiles.width, 0)),
            np.zeros(0),
            passes=tiles.passes,
        )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return tiles.average(
            lambda x: (centred := x - mean).T @ (centred @ block), block
        )

    eigenpairs = compute_leading_eigenpairs(
        multiply_by_covariance, tiles.width, components, spare, max_degree, tolerance
    )
    variances = eigenpairs.values[
        eigenpairs.values > _NOISE_FLOOR * eigenpairs.values[0]
    ]
    axes = eigenpairs.vectors[:, : len(variances)]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])

    projection = axes / np.sqrt(variances)
    identity = np.eye(len(variances))
    covariance = tiles.average(
        lambda x: (whitened := (x - mean) @ projection).T @ whitened, identity
    )
    errors = eigenpairs.error(len(variances)), float(
        np.abs(covariance - identity).max()
    )
    return WhiteningModel(
        tiles.count, mean, axes, variances, total_variance, *errors, tiles.passes
    )


def whiten(vectors_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: the centred ``embedding`` projected onto each component and divided by its standard deviation.

    No shuffle is needed. The result is null for vectors that are null or contain a null or non-finite entry. Vectors
    are zero-padded or truncated to the model's dimension. All rows are preserved, and empty input gives empty output.
    Other columns are preserved, but an existing ``whitened`` column is overwritten.
    """
    broadcast_model = vectors_df.sparkSession.sparkContext.broadcast(
        (model.mean, model.axes / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        mean, projection = broadcast_model.value
        values = [
            (tile - mean) @ projection
            for tile in _iter_tiles(batch, len(mean), MAX_TILE_VALUES)
        ]
        return to_list_array(
            np.concatenate(values).ravel(),
            np.arange(len(batch) + 1) * projection.shape[1],
        )

    is_valid = is_finite_vector(_embedding_as_doubles())
    truncated = when(is_valid, F.slice(_embedding_as_doubles(), 1, len(model.mean)))
    return vectors_df.withColumn("whitened", when(is_valid, project(truncated)))


class _TiledMatrix:
    """The valid vectors stored as checkpointed matrix tiles, downcast to float32 where that is lossless."""

    def __init__(self, vectors_df: DataFrame, tile_values: int) -> None:
        def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["vector"].value_lengths().to_numpy()
                for width in np.unique(lengths).tolist():
                    for tile in _iter_tiles(
                        batch["vector"].filter(lengths == width), width, tile_values
                    ):
                        values = _downcast_if_lossless(tile)
                        metadata = {
                            "height": [len(tile)],
                            "width": [width],
                            "dtype": [values.dtype.str],
                        }
                        yield pa.record_batch(
                            {**metadata, "values": [values.tobytes()]}
                        )

        valid_df = vectors_df.select(_embedding_as_doubles().alias("vector")).where(
            is_finite_vector(col("vector"))
        )
        tiles_df = materialize(
            valid_df.mapInArrow(
                pack_tiles, "height long, width long, dtype string, values binary"
            )
        )
        stats = tiles_df.agg(
            F.sum("height"), F.max("width"), F.sum(octet_length("values"))
        ).first()
        self.count, self.width, total_bytes = (stat or 0 for stat in stats)
        self.passes, self._tile_values = 0, tile_values
        self._tasks = max(
            get_num_blocks(total_bytes, _BYTES_PER_TASK),
            vectors_df.sparkSession.sparkContext.defaultParallelism,
        )
        self._tiles = tiles_df.coalesce(self._tasks)

    def average(
        self, sum_fn: Callable[[np.ndarray], np.ndarray], template: np.ndarray
    ) -> np.ndarray:
        """Sum ``sum_fn(tile)`` over all tiles in a single pass and divide by the number of vectors."""
        shape = template.shape
        width = self.width
        rows_per_tile = _get_rows_per_tile(self.width, self._tile_values)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for row in (row for batch in batches for row in batch.to_pylist()):
                tile = np.frombuffer(row["values"], row["dtype"]).reshape(
                    row["height"], row["width"]
                )
                for chunk in np.split(
                    tile, range(rows_per_tile, len(tile), rows_per_tile)
                ):
                    padded = np.zeros((len(chunk), width))
                    padded[:, : row["width"]] = chunk
                    total += sum_fn(padded)
            yield to_partial_sum_batch(TaskContext.get().partitionId(), total)

        self.passes += 1
        return tree_sum(
            self._tiles.mapInArrow(sum_partition, PARTIAL_SUM_SCHEMA),
            self._tasks,
            template,
        ) / max(self.count, 1)


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _get_rows_per_tile(width: int, tile_values: int) -> int:
    return max(1, tile_values // max(width, 1))


def _iter_tiles(
    vectors: pa.ListArray, width: int, tile_values: int
) -> Iterator[np.ndarray]:
    rows_per_tile = _get_rows_per_tile(width, tile_values)
    return (
        to_padded_matrix(vectors[start : start + rows_per_tile], width)
        for start in range(0, max(len(vectors), 1), rows_per_tile)
    )


def _downcast_if_lossless(tile: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        downcast = tile.astype(np.float32)
    return downcast if np.array_equal(downcast, tile) else tile


def _compute_moment_sums(centred: np.ndarray) -> np.ndarray:
    return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

"""Deduplicate embeddings with an exact, tiled cosine similarity self-join along their principal components.

Unit vectors are rotated so that the leading dimensions hold most of their norm, then partitioned into tiles by their
spatial cell in those dimensions. Tile pairs whose cells are too far apart are pruned. The remaining pairs are
multiplied a few dimensions at a time: the other dimensions contribute at most the product of the two suffix norms, so
a vector is pruned as soon as none of its pairs can still reach the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    size,
    unhex,
    when,
    zeroifnull,
)

from millrace.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    splitmix64,
    lengths_to_offsets,
    serialize_arrays,
    concat_ranges,
    unpack_arrays,
)
from millrace.llm.cells import NUM_CELLS, Bisection, BoundingBoxes
from millrace.llm.components import connected_components, merge_roots
from millrace.llm.frames import (
    get_num_blocks,
    hash_to_block,
    is_finite_vector,
    checkpoint_for_join,
)
from millrace.session import materialize

# Fractions of the dimensions after which the upper bound is checked.
STAGES = (0.25, 0.5, 0.75)

# Approximate maximum number of vector components per tile, which bounds task memory.
MAX_TILE_VALUES = 1 << 21

# Bounds are computed in single precision, so they must miss the threshold by this margin before a pair is pruned.
_PRUNING_TOLERANCE = 1e-3
_BOUNDING_BOX_DIMS = 16
# Approximate sample size for fitting the cell boundaries. The boundaries affect pruning only, never the results.
_SAMPLE_ROWS = 1 << 14
_SUBTILE_ROWS = 512
_TILE_PAIRS_PER_CORE = 6


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (its component's smallest id) and ``kept``.

    Every pair with a cosine similarity at or above the threshold is linked. The edge list is never materialized:
    identical vectors are deduplicated before comparison, and each tile pair emits only a link count and a component
    root per linked vector. ``tile_rows`` does not affect results and is chosen by :func:`choose_tile_size` by default.

    Vectors that are null, empty or zero, or contain a null or non-finite component, have no links. Shorter vectors are
    zero-padded to the longest length, and every task holds a covariance matrix of that length squared. For duplicate
    ids, the row with the smallest ``embedding`` is used; rows with a null id are dropped. Empty input returns no rows,
    and other columns are ignored.
    """
    by_id = vectors.where(isnotnull("vec_id")).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors_df = by_id.agg(
        F.min(col("embedding").cast("array<double>")).alias("vector")
    )
    is_valid = is_finite_vector(col("vector")) & exists("vector", lambda x: x != 0)
    vectors_df = materialize(
        vectors_df.withColumn(
            "digest", when(is_valid, unhex(md5(col("vector").cast("string"))))
        )
    )

    digest_counts_df = (
        vectors_df.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("vec_id").alias("first"), count("*"))
    )
    exact_duplicates_df = checkpoint_for_join(
        digest_counts_df.toDF("digest", "first", "copies").where(col("copies") > 1)
    )
    members_df = vectors_df.join(exact_duplicates_df, "digest", "left").withColumns(
        {"node": coalesce("first", "vec_id"), "copies": coalesce("copies", lit(1))}
    )
    distinct_df = members_df.where(isnotnull("digest") & (col("node") == col("vec_id")))
    matches_df = materialize(
        _compare_tile_pairs(
            distinct_df.select("node", "copies", "vector"), threshold, tile_rows
        )
    )

    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = degrees_df.join(
        connected_components(matches_df.select("node", "root")), "node", "left"
    )
    component_id = coalesce("root", "node")
    return members_df.join(checkpoint_for_join(linked_df), "node", "left").select(
        "vec_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            units = _l2_normalize(to_padded_matrix(batch["vector"], width))
            total += units.T @ units
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "moment": total[total != 0]}
        )

    partial_moments_df = vectors.select("vector").mapInArrow(
        compute_partial_moments, "cell long, moment double"
    )
    moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    matrix = np.zeros(width * width)
    matrix[moments["cell"].to_numpy()] = moments["moment"].to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(matrix.reshape(width, width)).eigenvectors[:, ::-1]
    )


def choose_tile_size(rows: int, width: int, cores: int) -> int:
    """Return the largest tile size that fits in a task and still gives every core a few tile pairs.

    Larger tiles are preferred because a tile is shuffled once per pair that it belongs to.
    """
    max_rows_for_parallelism = int(rows / np.sqrt(2 * _TILE_PAIRS_PER_CORE * cores))
    return max(min(max_rows_for_parallelism, MAX_TILE_VALUES // width), _SUBTILE_ROWS)


class Tile(NamedTuple):
    """Unit vectors and, for each pruning stage, that stage's rotated dimensions with the suffix norm appended."""

    units: np.ndarray
    stages: list[np.ndarray]

    @classmethod
    def of(cls, units: np.ndarray, axes: np.ndarray) -> "Tile":
        rotated = (units @ axes).astype(np.float32)
        split_points = [int(np.ceil(fraction * len(axes))) for fraction in STAGES]
        suffix_norms = [
            np.linalg.norm(rotated[:, split_point:], axis=1)
            for split_point in split_points
        ]
        dimensions = np.split(rotated, split_points, axis=1)[:-1]
        return cls(
            units,
            [
                np.column_stack(stage)
                for stage in zip(dimensions, suffix_norms, strict=True)
            ],
        )


def find_similar_pairs(
    left: Tile, right: Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs from ``rows`` and ``columns`` whose double-precision cosine similarity meets the threshold."""
    partial_dot = np.float32(0)
    for left_stage, right_stage in zip(left.stages, right.stages, strict=True):
        # A single matrix product gives this stage's contribution plus an upper bound on all later stages.
        upper_bound = left_stage[rows] @ right_stage[columns].T
        upper_bound += partial_dot
        is_candidate = upper_bound >= threshold - _PRUNING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            return rows, columns
        partial_dot = upper_bound[row_mask][:, column_mask] - np.outer(
            left_stage[rows, -1], right_stage[columns, -1]
        )
    row_indices, column_indices = np.nonzero(
        left.units[rows] @ right.units[columns].T >= threshold
    )
    return rows[row_indices], columns[column_indices]


def _compare_tile_pairs(
    distinct_df: DataFrame, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Compare candidate tile pairs, returning a ``node``, ``links``, ``root`` row for each linked node in each pair."""
    rows, width = (
        value or 1
        for value in distinct_df.agg(count("*"), F.max(size("vector"))).first()
    )
    sc = distinct_df.sparkSession.sparkContext
    axes = sc.broadcast(compute_principal_axes(distinct_df, width))
    leading_axes = axes.value[:, :_BOUNDING_BOX_DIMS]
    with_cells_df = _assign_cells(distinct_df, leading_axes, rows)
    cell_sizes, boxes = _compute_cell_stats(with_cells_df, leading_axes.shape[1])
    cell_offsets, boxes = lengths_to_offsets(cell_sizes), sc.broadcast(boxes)
    tile_rows = tile_rows or choose_tile_size(rows, width, sc.defaultParallelism)
    max_distance = np.sqrt(max(2 - 2 * threshold, 0)) + _PRUNING_TOLERANCE

    @arrow_udf("long")
    def assign_tile(nodes: pa.Array, cells: pa.Array) -> pa.Array:
        # Hash each vector to a position within its cell, so that a skewed cell is spread across many tiles.
        cell_ids = cells.to_numpy()
        hashes = splitmix64(nodes.to_numpy()).view(np.int64)
        return pa.array(
            (cell_offsets[cell_ids] + hashes % cell_sizes[cell_ids]) // tile_rows
        )

    def serialize_tile(tile: pa.Table) -> pa.Table:
        nearby_cells = boxes.value.within(
            np.unique(tile["cell"].to_numpy()), max_distance
        )
        first_tiles = cell_offsets[nearby_cells] // tile_rows
        last_tiles = (cell_offsets[nearby_cells + 1] - 1) // tile_rows
        candidate_tiles = np.unique(
            concat_ranges(first_tiles, last_tiles - first_tiles + 1)
        )
        matrix = to_padded_matrix(tile["vector"].combine_chunks(), width)
        payload = serialize_arrays(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            _downcast_if_lossless(matrix),
        )
        return pa.table(
            {
                "tile": tile["tile"][:1],
                "partners": [candidate_tiles],
                "packed": [payload],
            }
        )

    def compare_pair(key: tuple[pa.Scalar, ...], pair: pa.Table) -> pa.Table:
        tiles = [unpack_arrays(payload) for payload in pair["packed"].to_pylist()]
        is_complete = len(tiles) == len({tile_id.as_py() for tile_id in key})
        matches = (
            _compare_tiles(tiles, axes.value, threshold)
            if is_complete
            else [[], [], []]
        )
        return pa.table(
            [pa.array(column, pa.int64()) for column in matches],
            names=["node", "links", "root"],
        )

    with_tiles_df = with_cells_df.drop("lead").withColumn(
        "tile", assign_tile("node", "cell")
    )
    tiles_df = with_tiles_df.groupBy("tile").applyInArrow(
        serialize_tile, "tile long, partners array<long>, packed binary"
    )
    replicated_df = tiles_df.select(
        "tile", "packed", explode("partners").alias("partner")
    )
    pairs_df = replicated_df.select(
        least("tile", "partner").alias("low"),
        greatest("tile", "partner").alias("high"),
        "packed",
    )
    return pairs_df.groupBy("low", "high").applyInArrow(
        compare_pair, "node long, links long, root long"
    )


def _assign_cells(
    distinct_df: DataFrame, leading_axes: np.ndarray, rows: int
) -> DataFrame:
    """Add ``lead``, the projection onto the leading axes, and ``cell``. Checkpointed to keep the assignments stable."""

    def project(vectors: pa.Array) -> np.ndarray:
        return (
            _l2_normalize(to_padded_matrix(vectors, len(leading_axes))) @ leading_axes
        )

    def to_float_lists(projected: np.ndarray) -> pa.ListArray:
        return to_list_array(
            projected.astype(np.float32).ravel(),
            np.arange(len(projected) + 1) * leading_axes.shape[1],
        )

    @arrow_udf("array<float>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        return to_float_lists(project(vectors))

    sample_df = distinct_df.where(
        hash_to_block("node", get_num_blocks(rows, _SAMPLE_ROWS)) == 0
    ).select(project_udf("vector"))
    sample = to_padded_matrix(
        sample_df.toArrow()[0].combine_chunks(), leading_axes.shape[1]
    )
    bisection = distinct_df.sparkSession.sparkContext.broadcast(Bisection.of(sample))

    @arrow_udf("struct<lead: array<float>, cell: long>")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        projected = project(vectors)
        return pa.record_batch(
            {
                "lead": to_float_lists(projected),
                "cell": bisection.value.cells_of(projected),
            }
        ).to_struct_array()

    return materialize(
        distinct_df.withColumn("place", assign_cell("vector")).select(
            *distinct_df.columns, "place.*"
        )
    )


def _compute_cell_stats(
    with_cells_df: DataFrame, dimensions: int
) -> tuple[np.ndarray, BoundingBoxes]:
    """Return the number of vectors in each cell and the bounding boxes of the non-empty cells."""
    low, high = (
        array(*[agg_func(col("lead")[axis]) for axis in range(dimensions)])
        for agg_func in (F.min, F.max)
    )
    stats = (
        with_cells_df.groupBy("cell")
        .agg(count("*"), low, high)
        .toDF("cell", "size", "low", "high")
        .toArrow()
    )
    stats, cell_sizes = stats.sort_by("cell"), np.zeros(NUM_CELLS, np.int64)
    cell_sizes[stats["cell"].to_numpy()] = stats["size"].to_numpy()
    corners = (
        to_padded_matrix(stats[name].combine_chunks(), dimensions)
        for name in ("low", "high")
    )
    return cell_sizes, BoundingBoxes(stats["cell"].to_numpy(), *corners)


def _compare_tiles(
    tiles: list[list[np.ndarray]], axes: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Compare two tiles, or one tile with itself, and return the linked nodes, link counts and component roots."""
    nodes, copies = (
        np.concatenate([tile[column] for tile in tiles]) for column in (0, 1)
    )
    left = Tile.of(_l2_normalize(tiles[0][2]), axes)
    right = Tile.of(_l2_normalize(tiles[-1][2]), axes)
    right_offset = len(nodes) - len(right.units)
    link_counts, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for rows in _split_into_subtiles(len(left.units)):
        for columns in (
            subtile
            for subtile in _split_into_subtiles(len(right.units))
            if right_offset + subtile[-1] > rows[0]
        ):
            src, dst = find_similar_pairs(left, right, rows, columns, threshold)
            is_upper_triangle = src < right_offset + dst
            src = src[is_upper_triangle]
            dst = right_offset + dst[is_upper_triangle]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = merge_roots(roots, src, dst)
    return [column[link_counts > 0] for column in (nodes, link_counts, nodes[roots])]


def _split_into_subtiles(rows: int) -> list[np.ndarray]:
    return np.split(np.arange(rows), range(_SUBTILE_ROWS, rows, _SUBTILE_ROWS))


def _downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Downcast to float32 if that is lossless. This reduces shuffle size, as each tile is replicated many times."""
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if np.array_equal(downcast, matrix) else matrix


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, first rescaling by a power of two so that squaring cannot overflow or underflow."""
    matrix = matrix.astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

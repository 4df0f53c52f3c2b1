"""Exact top-k maximum inner product search, using cover trees over blocks of query and data vectors.

Queries and data share the top level of their trees: each vector is assigned to the *cell* of its nearest centre, and a
large cell is hash-partitioned into several blocks. Each query block first searches its most promising data block, which
gives every query a k-th best score as a pruning threshold. It is then joined only with the cells whose score upper
bound, derived from the covering radius, reaches the threshold of at least one of its queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    format_string,
    inline,
    isnotnull,
    lit,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    to_padded_matrix,
    lengths_to_offsets,
    serialize_arrays,
    concat_ranges,
    unpack_arrays,
)
from millrace.llm.cover_tree import (
    MAX_SCORE,
    CoverTree,
    DualTreeSearch,
    compute_score_upper_bounds,
    build_cover_tree,
    sample_farthest_points,
)
from millrace.llm.frames import get_num_blocks, hash_to_block, is_finite_vector
from millrace.session import materialize, measured

MAX_CELLS = 1024

_SAMPLES_PER_CELL = 32
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


class _CellIndex(NamedTuple):
    """The centre and covering radius of each cell. Cell ``i`` owns the block ids in ``[offsets[i], offsets[i + 1])``."""

    centres: np.ndarray
    radii: np.ndarray
    offsets: np.ndarray

    def best_block(self, query_tree: CoverTree, salt: int) -> int:
        block_counts = np.diff(self.offsets)
        cell = np.where(
            block_counts > 0, (query_tree.points @ self.centres.T).mean(axis=0), -np.inf
        ).argmax()
        return int(self.offsets[cell] + salt % block_counts[cell])

    def blocks_within_reach(
        self, query_tree: CoverTree, thresholds: np.ndarray
    ) -> np.ndarray:
        is_pruned = (
            compute_score_upper_bounds(query_tree.points, self.centres, self.radii)
            < thresholds[:, None]
        ).all(axis=0)
        return concat_ranges(
            self.offsets[:-1][~is_pruned], np.diff(self.offsets)[~is_pruned]
        )


def quantise(vectors_df: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component ``x`` quantised to the integer ``floor(scale * x)``.

    The values are stored as doubles, which represent them exactly at any magnitude. Rows with a null id, a null vector,
    or a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    scaled = transform(vector, lambda x: x * scale)
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**52, floor(x)).otherwise(x)
    )
    return vectors_df.where(isnotnull("vec_id") & is_finite_vector(vector)).select(
        "vec_id", floored.alias("embedding")
    )


def top_inner_products(
    queries_df: DataFrame,
    data_df: DataFrame,
    k: int,
    block_values: int = 1 << 20,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Self-matches are excluded, and ties are broken by the smaller ``vec_id``. A query with fewer than ``k`` candidates
    returns all of them, and the result is empty if either input is. Scores are exact; a top-k score that overflows
    64 bits fails the job with an error naming both ids. Shorter vectors are zero-padded to the longest, which reduces
    the rows per block rather than increasing block size. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Identical vectors are spread across several blocks. Other columns are ignored.

    Args:
        queries_df: Query vectors with ``vec_id`` and an integer-valued ``embedding``, as returned by :func:`quantise`.
        data_df: Candidate vectors with the same schema.
        k: Number of matches to return per query.
        block_values: Approximate number of vector components per data block; query blocks are a quarter of this size.
        leaf_rows: Maximum number of points in a leaf node. Leaves are compared with a single matrix multiplication.
    """
    data_trees_df, initial_df = run_initial_search(
        queries_df, data_df, k, block_values, leaf_rows
    )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in _iter_rows(batches):
            yield _to_match_batch(
                DualTreeSearch(
                    *_deserialize_trees(pair), k, np.array(pair["floors"], np.int64)
                ).run()
            )

    block_pairs_df = initial_df.select(
        "queries", "floors", explode("partners").alias("block")
    ).join(data_trees_df, "block")
    matches_df = initial_df.select(inline("found")).union(
        block_pairs_df.mapInArrow(search_block_pairs, _MATCH_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    overflow_message = format_string(
        "the score of query %d and vector %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = (
        when(F.abs("score") < MAX_SCORE, col("score"))
        .otherwise(raise_error(overflow_message))
        .alias("score")
    )
    return (
        matches_df.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


def run_initial_search(
    queries_df: DataFrame, data_df: DataFrame, k: int, block_values: int, leaf_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Build a cover tree per block and search each query block against its most promising data block.

    Returns the tree of each data ``block``, and one row per query block with its tree, its initial matches (``found``),
    its k-th best scores (``floors``), and the data blocks still to search (``partners``).
    """
    (queries_df, query_stats), (data_df, data_stats) = _deduplicate_vectors(
        queries_df
    ), _deduplicate_vectors(data_df)
    width = max(query_stats["width"] or 1, data_stats["width"] or 1)
    block_rows = max(4, block_values // max(width, 64))
    # Limit the number of cells so that query blocks are full and the centres take no more space than one block.
    num_cells = max(
        1, min(query_stats["rows"] // (block_rows // 2), MAX_CELLS, block_rows)
    )
    sample = (
        data_df.orderBy(xxhash64("vec_id"))
        .limit(min(_SAMPLES_PER_CELL * num_cells, block_rows))
        .toArrow()
    )
    centres = sample_farthest_points(
        to_padded_matrix(sample["embedding"].combine_chunks(), width), num_cells
    )
    blocked_data_df, cell_index = _assign_blocks(data_df, centres, block_rows)
    broadcast_index = data_df.sparkSession.sparkContext.broadcast(tuple(cell_index))

    def build_tree(block: pa.Table) -> CoverTree:
        return build_cover_tree(
            block["vec_id"].to_numpy(),
            to_padded_matrix(block["embedding"].combine_chunks(), width),
            leaf_rows,
        )

    def index_data_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": block["block"][:1],
                "data": [serialize_arrays(*build_tree(block))],
            }
        )

    def route_query_block(block: pa.Table) -> pa.Table:
        tree = build_tree(block)
        best_block = _CellIndex(*broadcast_index.value).best_block(
            tree, block["block"][0].as_py()
        )
        return pa.table({"block": [best_block], "queries": [serialize_arrays(*tree)]})

    def search_best_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in _iter_rows(batches):
            query_tree, data_tree = _deserialize_trees(pair)
            search = DualTreeSearch(query_tree, data_tree, k)
            matches = _to_match_batch(search.run()).to_struct_array()
            candidate_blocks = _CellIndex(*broadcast_index.value).blocks_within_reach(
                query_tree, search.floors
            )
            list_columns = {
                "floors": search.floors,
                "partners": candidate_blocks[candidate_blocks != pair["block"]],
                "found": matches,
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch({"queries": [pair["queries"]], **row})

    data_trees_df = materialize(
        blocked_data_df.groupBy("block").applyInArrow(
            index_data_block, "block long, data binary"
        )
    ).hint("merge")
    blocked_queries_df, _ = _assign_blocks(
        queries_df.where(lit(data_stats["rows"] > 0)), centres, block_rows // 4
    )
    routed_df = (
        blocked_queries_df.groupBy("block")
        .applyInArrow(route_query_block, "block long, queries binary")
        .join(data_trees_df, "block")
    )
    schema = f"queries binary, floors array<long>, partners array<long>, found array<struct<{_MATCH_SCHEMA}>>"
    return data_trees_df, materialize(routed_df.mapInArrow(search_best_block, schema))


def _deduplicate_vectors(vectors_df: DataFrame) -> tuple[DataFrame, dict]:
    deduplicated_df = vectors_df.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min("embedding").alias("embedding"))
    return measured(deduplicated_df, rows=count("*"), width=F.max(size("embedding")))


def _assign_blocks(
    vectors_df: DataFrame, centres: np.ndarray, block_rows: int
) -> tuple[DataFrame, _CellIndex]:
    """Assign each vector to a ``block`` and build the cell index."""
    broadcast_centres = vectors_df.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("struct<cell: int, distance: double>")
    def find_nearest_centre(batch: pa.Array) -> pa.Array:
        cell_centres = broadcast_centres.value
        cells = []
        distances = []
        for start in range(0, len(batch), block_rows):
            points = to_padded_matrix(
                batch[start : start + block_rows], cell_centres.shape[1]
            )
            cells.append(
                (np.square(cell_centres).sum(axis=1) - 2 * points @ cell_centres.T)
                .argmin(axis=1)
                .astype(np.int32)
            )
            distances.append(np.linalg.norm(points - cell_centres[cells[-1]], axis=1))
        return pa.record_batch(
            {"cell": np.concatenate(cells), "distance": np.concatenate(distances)}
        ).to_struct_array()

    assigned_df = vectors_df.withColumn(
        "nearest", find_nearest_centre("embedding")
    ).select("vec_id", "embedding", "nearest.*")
    block_counts = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, num_rows, radius in (
        assigned_df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        block_counts[cell], radii[cell] = get_num_blocks(num_rows, block_rows), radius
    first_block, num_blocks = (
        lit(values)[col("cell")]
        for values in (lengths_to_offsets(block_counts), block_counts)
    )
    return assigned_df.withColumn(
        "block", first_block + hash_to_block("vec_id", num_blocks)
    ), _CellIndex(centres, radii, lengths_to_offsets(block_counts))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _deserialize_trees(pair: dict) -> list[CoverTree]:
    return [CoverTree(*unpack_arrays(pair[side])) for side in ("queries", "data")]


def _to_match_batch(matches: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.record_batch(list(matches), names=["query_id", "vec_id", "score"])

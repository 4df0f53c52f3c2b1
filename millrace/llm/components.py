"""Distributed connected components.

Alternates two steps, as in Kiveris et al., "Connected components in MapReduce and beyond" (2014), neither of which
increases the edge count. The first hash-partitions edges into blocks by their larger endpoint and contracts each block
to stars. The second redirects each edge from its smaller endpoint to that node's minimum neighbour.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, posexplode

from millrace.llm.frames import (
    get_num_blocks,
    hash_to_block,
    checkpoint_for_join,
    checkpoint_summary,
)


def connected_components(pairs_df: DataFrame, block_edges: int = 250_000) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node id in its component, for every node that is not itself a root.

    ``pairs_df`` is an edge list with two integer columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    valid_df = pairs_df.toDF("left", "right").where(col("left") != col("right"))
    node = greatest("left", "right").cast("long")
    root = least("left", "right").cast("long")
    edges_df = valid_df.select(node.alias("node"), root.alias("root"))

    def contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A node with many smaller neighbours skews its block, so oversized blocks are contracted in chunks.
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) > 2 * block_edges:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
            buffer.append(batch)
        yield _contract_to_stars(pa.Table.from_batches(buffer))

    while True:
        edges_df = checkpoint_summary(edges_df.distinct())
        blocked_df = edges_df.withColumn(
            "block",
            hash_to_block("node", get_num_blocks(edges_df.count(), block_edges)),
        )
        stars_df = checkpoint_summary(
            blocked_df.groupBy("block").applyInArrow(
                contract_block, "node long, root long"
            )
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        min_roots_df = checkpoint_for_join(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "lower")
        )
        edges_df = stars_df.join(min_roots_df, "root", "left").select(
            "node", coalesce("lower", "root").alias("root")
        )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` and return updated ``roots``, mapping each index to its component's minimum."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a root and a leaf."""
    roles_df = stars_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "node")
    )
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("is_leaf") + 1 - F.min("is_leaf")).alias("roles")
    )
    return role_counts_df.where(col("roles") > 1).count() == 0

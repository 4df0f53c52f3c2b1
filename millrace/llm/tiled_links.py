"""Link similar members within groups of any size, without materializing all pairs or loading a group into one task.

Each group is hash-partitioned into tiles, and one member, the *anchor*, is replicated to every tile. Members connected
to the anchor within their tile are transitively connected and need no further comparison, so a huge group of
near-duplicates takes linear time. The initial anchor is the minimum member; if it turns out to be an outlier, the group
is tiled again with its best-connected member as the anchor. Only the remaining *unanchored* (``loose``) members are
then compared against all tiles of their group, so no connection is missed.

These cross-tile comparisons are quadratic for a *skewed* group, one with many unanchored members, so callers can supply
a fallback strategy for such groups.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from millrace.llm.components import merge_roots
from millrace.llm.frames import hash_to_block, checkpoint_for_join
from millrace.session import materialize

# Maps a tile's payloads to a boolean matrix indicating which pairs are similar.
SimilarityFn = Callable[[pa.Array], np.ndarray]

_ROWS_PER_BATCH = 64
# An unanchored member similar to at least this fraction of its tile justifies a second pass with it as the anchor.
_HUB_COVERAGE_RATIO = 0.25


class SkewedGroupPolicy(NamedTuple):
    """Delegate groups with more than ``tiles`` tiles of unanchored members to ``link``, which maps members to links."""

    tiles: int
    link: Callable[[DataFrame], DataFrame]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
    skew_policy: SkewedGroupPolicy | None = None,
    least_by: Sequence[str] = (),
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connected components as all similar pairs within the groups.

    Args:
        members: DataFrame with ``group``, ``id`` and ``weight``, the fraction of a tile that the member occupies.
        payloads: One row per ``id`` with the ``payload`` to compare. Both DataFrames are read up to three times.
        similarity_fn: Computes the boolean similarity matrix for a tile's payloads.
        skew_policy: Fallback for skewed groups. If None, they use the same cross-tile comparison as other groups.
        least_by: Columns of ``members`` to order by, ahead of ``id``, when selecting the initial anchor.
    """

    def link_within_tiles(groups: DataFrame) -> DataFrame:
        all_tiles = sequence(lit(0), col("tiles") - 1)
        assigned_tile = array(hash_to_block("id", col("tiles")))
        assignments = members.join(groups, "group").withColumn(
            "follows", col("id") != col("anchor")
        )
        assignments = assignments.withColumn(
            "tile", explode(when(col("follows"), assigned_tile).otherwise(all_tiles))
        )
        return materialize(
            _with_local_roots(
                assignments, ["group", "tile"], "follows", payloads, similarity_fn
            )
        )

    anchor_id = F.min(struct(*least_by, "id"))["id"] if least_by else F.min("id")
    initial_anchors = members.groupBy("group").agg(
        ceil(F.sum("weight")).alias("tiles"), anchor_id.alias("anchor")
    )
    tiled_df = link_within_tiles(checkpoint_for_join(initial_anchors))
    if not tiled_df.where(_is_unanchored()).count():
        return tiled_df.select("id", "root")

    hub_anchors = checkpoint_for_join(_reselect_anchors(tiled_df))
    if hub_anchors.count():
        tiled_df = tiled_df.join(hub_anchors, "group", "left_anti").unionByName(
            link_within_tiles(hub_anchors)
        )
    links = tiled_df.select("id", "root")
    tile_counts = checkpoint_for_join(_find_unresolved_groups(tiled_df))
    if (
        skew_policy
        and (
            skewed_groups := tile_counts.where(col("loose") > skew_policy.tiles)
        ).count()
    ):
        links = links.union(
            skew_policy.link(members.join(skewed_groups, "group", "left_semi"))
        )
        tile_counts = tile_counts.where(col("loose") <= skew_policy.tiles)
    cross_tile_links = _with_local_roots(
        _assign_tile_pairs(tiled_df, tile_counts),
        ["group", "low", "high"],
        "id",
        payloads,
        similarity_fn,
    )
    return links.union(cross_tile_links.select("id", "root"))


def _is_unanchored() -> Column:
    return (col("tiles") > 1) & (col("root") != col("anchor"))


def _reselect_anchors(tiled_df: DataFrame) -> DataFrame:
    """Return ``group``, ``tiles`` and a new ``anchor`` for groups whose best-connected member is unanchored."""
    hub = F.max(struct("reach", "id", _is_unanchored().alias("is_loose"))).alias("hub")
    hubs = (
        tiled_df.where((col("tiles") > 1) & (col("reach") >= _HUB_COVERAGE_RATIO))
        .groupBy("group", "tiles")
        .agg(hub)
    )
    return hubs.where("hub.is_loose").select(
        "group", "tiles", col("hub.id").alias("anchor")
    )


def _filter_followers(tiled_df: DataFrame) -> DataFrame:
    return tiled_df.where((col("tiles") > 1) & col("follows"))


def _find_unresolved_groups(tiled_df: DataFrame) -> DataFrame:
    """Return each ``group`` that has unanchored members, with its ``loose`` and ``anchored`` tile counts."""
    tile_counts = (
        _filter_followers(tiled_df)
        .groupBy("group")
        .agg(
            ceil(F.sum(when(_is_unanchored(), col("weight")).otherwise(0))).alias(
                "loose"
            ),
            ceil(F.sum(when(_is_unanchored(), 0).otherwise(col("weight")))).alias(
                "anchored"
            ),
        )
    )
    return tile_counts.where(col("loose") > 0)


def _assign_tile_pairs(tiled_df: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Assign members (``group``, ``id``) to the tile pairs (``low``, ``high``) that include an unanchored tile."""
    # Renumber the tiles so that those with unanchored members come first.
    num_unanchored_tiles = col("loose")
    num_tiles = col("loose") + col("anchored")
    assigned_tile = when(
        _is_unanchored(), hash_to_block("id", num_unanchored_tiles)
    ).otherwise(num_unanchored_tiles + hash_to_block("id", col("anchored")))
    partner_tile = explode(
        sequence(
            lit(0),
            when(_is_unanchored(), num_tiles).otherwise(num_unanchored_tiles) - 1,
        )
    )
    tile_pairs = (
        _filter_followers(tiled_df)
        .join(tile_counts, "group")
        .withColumn("own", assigned_tile)
        .withColumn("partner", partner_tile)
    )
    return tile_pairs.where((col("own") != col("partner")) | (num_tiles == 1)).select(
        "group",
        "id",
        least("own", "partner").alias("low"),
        greatest("own", "partner").alias("high"),
    )


def _with_local_roots(
    assignments: DataFrame,
    group_keys: list[str],
    sort_col: str,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
) -> DataFrame:
    """Find connected components among rows with the same ``group_keys``, adding ``root`` and ``reach`` columns.

    ``root`` is the id of the first member of the component, ordered by ``sort_col`` and then by id. ``reach`` is the
    number of other members similar to this one, divided by the number of rows with the same keys.
    """

    def find_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(sort_col, "ascending"), ("id", "ascending")])
        adjacency = similarity_fn(tile["payload"].combine_chunks())
        roots = np.arange(len(tile))
        for start in range(0, len(tile), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            left, right = np.nonzero(
                adjacency[row_slice] & (roots[row_slice, None] != roots)
            )
            roots = merge_roots(roots, start + left, right)
        tile_with_roots = tile.drop_columns("payload").append_column(
            "root", tile["id"].take(roots)
        )
        return tile_with_roots.append_column(
            "reach", pa.array((adjacency.sum(axis=1) - 1) / len(tile))
        )

    joined_df = assignments.join(payloads, "id")
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in joined_df.drop("payload").schema
        ]
    )
    return joined_df.groupBy(*group_keys).applyInArrow(
        find_components, schema.add("root", "long").add("reach", "double")
    )

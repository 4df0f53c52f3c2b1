"""Tests for linking similar rows within groups much larger than one tile."""

from itertools import combinations

import numpy as np
import pytest

from millrace.llm.tiled_links import link_within_groups
from tests.llm.support import connected_component_ids
from tests.support import make_df

TILES, TILE_ROWS = 30, 16
CLOSE_VALUES = [i / 1000 for i in range(TILES * TILE_ROWS)]


@pytest.mark.parametrize(
    ("values", "passes"),
    [(CLOSE_VALUES, 1), ([50.0, *CLOSE_VALUES[4:], 50.9, 51.8, 1.478], 3)],
    ids=["all alike", "the least member is an outlier"],
)
def test_linking_large_near_duplicate_group_scales_linearly(spark, values, passes):
    tiles_compared = spark.sparkContext.accumulator(0)

    def is_within_unit_distance(tile):
        tiles_compared.add(1)
        return np.abs(np.subtract.outer(tile.to_numpy(), tile.to_numpy())) <= 1

    ids = range(len(values))
    members = make_df(
        spark,
        "group long, id long, weight double",
        [(7, member_id, 1 / TILE_ROWS) for member_id in ids],
    )
    payloads = make_df(spark, "id long, payload double", list(enumerate(values)))
    edges = link_within_groups(members, payloads, is_within_unit_distance).collect()
    expected_edges = [
        (left, right)
        for left, right in combinations(ids, 2)
        if abs(values[left] - values[right]) <= 1
    ]
    assert connected_component_ids(ids, edges) == connected_component_ids(
        ids, expected_edges
    )
    assert TILES <= tiles_compared.value <= passes * TILES

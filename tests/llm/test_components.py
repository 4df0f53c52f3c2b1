"""Tests for distributed connected components and tiled linking within groups."""

import random
from itertools import combinations, pairwise

import numpy as np

from millrace.llm.components import connected_components
from millrace.llm.tiled_links import link_within_groups
from tests.llm.support import connected_component_ids
from tests.support import make_df, collect_sorted_rows

MEMBERS = "group long, id long, weight double"
PAYLOADS = "id long, payload double"


def test_path_and_star_graphs_are_merged_across_blocks(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *[(n, 999) for n in range(200, 400)],
    ]
    edges += [(-5, 7), (7, -5), (500, 500)]
    expected = connected_component_ids({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 1)]), block_edges=50
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiling_preserves_connected_components(spark):
    rng = random.Random(1)
    positions = {
        n: rng.choice([0.0, rng.uniform(0, 120)]) if n else 0.0 for n in range(240)
    }
    members = make_df(spark, MEMBERS, [(n % 2, n, 1 / 16) for n in positions])

    def match_within_distance(tile):
        return np.abs(tile.to_numpy()[:, None] - tile.to_numpy()) <= 2

    edges = link_within_groups(
        members, make_df(spark, PAYLOADS, positions.items()), match_within_distance
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if a % 2 == b % 2 and abs(positions[a] - positions[b]) <= 2
    ]
    assert connected_component_ids(
        positions, collect_sorted_rows(edges)
    ) == connected_component_ids(positions, expected_edges)


def test_large_group_of_similar_members_is_linked_in_one_pass_of_small_tiles(spark):
    def match_all(tile):
        assert len(tile) < 100
        return np.ones((len(tile), len(tile)), bool)

    members = make_df(spark, MEMBERS, [(0, n, 1 / 50) for n in range(3000)])
    edges = collect_sorted_rows(
        link_within_groups(
            members,
            make_df(spark, PAYLOADS, [(n, 0.0) for n in range(3000)]),
            match_all,
        )
    )
    assert set(edges) == {(n, 0) for n in range(3000)} and len(edges) < 3100

"""Tests for tiled embedding deduplication, checked against the full cosine similarity matrix."""

import numpy as np
import pytest

from millrace.llm import embedding_dedup
from millrace.llm.arrays import unpack_arrays
from millrace.llm.embedding_dedup import (
    MAX_TILE_VALUES,
    Tile,
    find_similar_pairs,
    find_embedding_duplicates,
    choose_tile_size,
)
from tests.llm.support import connected_component_ids
from tests.support import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, kept int"


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 300), (24, 300), (24, 10_000)])
def test_link_counts_and_components_match_brute_force(spark, width, tile_rows):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(40, width))[rng.integers(40, size=1200)] + rng.normal(
        0, 0.23, (1200, width)
    )
    matrix[:200], matrix[200:500] = matrix[0], 3 * matrix[1000] + rng.normal(
        0, 0.001, (300, width)
    )
    ids = rng.permutation(len(matrix)).tolist()
    adjacency = (units(matrix) @ units(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = connected_component_ids(
        ids,
        [
            (ids[a], ids[b])
            for a, b in zip(*np.nonzero(np.triu(adjacency)), strict=True)
        ],
    )
    expected = [
        (key, count, roots[key], roots[key] == key)
        for key, count in zip(ids, adjacency.sum(axis=1), strict=True)
    ]
    vectors = make_df(
        spark,
        VECTOR_SCHEMA,
        [(key, row, 0) for key, row in zip(ids, matrix.tolist(), strict=True)],
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(vectors, tile_rows=tile_rows)
    ) == sorted(expected)


def test_most_tile_pairs_are_pruned_for_clustered_vectors(spark, monkeypatch):
    unpack_calls = spark.sparkContext.accumulator(0)

    def unpack_and_count(packed):
        unpack_calls.add(1)
        return unpack_arrays(packed)

    monkeypatch.setattr(embedding_dedup, "unpack_arrays", unpack_and_count)
    rng, n_tiles = np.random.default_rng(0), 60
    matrix = rng.normal(size=(60, 64))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.22, (6000, 64)
    )
    link_counts = (units(matrix) @ units(matrix).T >= 0.95).sum(axis=1) - 1
    vectors = make_df(
        spark, VECTOR_SCHEMA, [(key, row, 0) for key, row in enumerate(matrix.tolist())]
    )
    actual = find_embedding_duplicates(vectors, tile_rows=len(matrix) // n_tiles)
    assert link_counts.sum() and collect_sorted_rows(
        actual, "vec_id", "n_links"
    ) == list(enumerate(link_counts))
    assert n_tiles <= unpack_calls.value < 0.2 * n_tiles**2


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    similar = [[1.0], [1e300, 0.0], [1e-300, 1e-302]]
    rows = [*enumerate(invalid), *enumerate(similar, 20), (20, [1.0]), (None, [1.0])]
    actual = collect_sorted_rows(
        find_embedding_duplicates(
            make_df(spark, VECTOR_SCHEMA, [(*row, 0) for row in rows])
        )
    )
    assert actual == [(n, 0, n, True) for n in range(len(invalid))] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]


def test_tile_size_grows_with_row_count_up_to_limit():
    assert choose_tile_size(100_000, 64, cores=8) < choose_tile_size(
        200_000, 64, cores=8
    )
    assert choose_tile_size(100_000, 64, cores=80) < choose_tile_size(
        100_000, 64, cores=8
    )
    assert [
        width * choose_tile_size(10**10, width, cores=4000) for width in (64, 1024)
    ] == [MAX_TILE_VALUES] * 2


def test_threshold_is_applied_in_double_precision():
    angles = np.arccos([1, 0.95 + 1e-12, 0.95 - 1e-12, 0])
    tile = Tile.of(np.column_stack([np.cos(angles), np.sin(angles)]), np.eye(2))
    assert find_similar_pairs(tile, tile, np.array([0]), np.arange(1, 4), 0.95)[
        1
    ].tolist() == [1]

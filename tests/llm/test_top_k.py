"""Tests for dual-tree top-k inner product search against brute force."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from millrace.llm.cover_tree import DualTreeSearch, build_cover_tree
from millrace.llm.top_k import quantise, run_initial_search, top_inner_products
from tests.support import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "spread": RNG.integers(-20, 20, (400, 32)),
    "tied": RNG.integers(-1, 2, (400, 3)),
    "equal": np.ones((700, 4), np.int64),
    "huge": 2**29 + RNG.integers(-2, 2, (200, 8)),
    "few": RNG.integers(-5, 5, (3, 2)),
}


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("name", VECTOR_DATASETS)
def test_dual_tree_search_matches_brute_force(name):
    points = VECTOR_DATASETS[name]
    ids = RNG.permutation(len(points))
    result = DualTreeSearch(
        build_cover_tree(ids[::5], points[::5], 4), build_cover_tree(ids, points, 4), 5
    ).run()
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), points.tolist(), strict=True)), ids[::5].tolist(), 5
    )
    assert sorted(zip(*result, strict=True)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_prunes_most_pairs_of_clustered_vectors():
    points = np.repeat(RNG.integers(-100, 100, (20, 16)), 200, axis=0) + RNG.integers(
        -3, 4, (4000, 16)
    )
    ids = np.arange(len(points))
    search = DualTreeSearch(
        build_cover_tree(ids[::10], points[::10], 16),
        build_cover_tree(ids, points, 16),
        10,
    )
    search.run()
    assert search.compared < 0.2 * 400 * 4000


def test_multi_block_search_with_edge_case_vectors_matches_brute_force(spark):
    valid_vectors = {n: RNG.normal(size=6).tolist() for n in range(90)}
    valid_vectors |= {n: valid_vectors[0] for n in range(90, 130)} | {
        130: [0.0] * 6,
        131: [-0.01, 2.0],
        -20: [],
    }
    valid_vectors |= {132: [4e7], 133: [0.0] * 6 + [1e30]}
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("inf")]]
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 200),
    ]
    vectors = quantise(
        make_df(
            spark,
            "vec_id long, embedding array<double>, score int",
            [(*r, 0) for r in rows],
        ),
        64,
    )
    result = top_inner_products(
        vectors.where("vec_id % 5 = 0"), vectors, 7, block_values=64 * 40, leaf_rows=4
    )
    quantised = {
        vec_id: [int(np.floor(64 * x)) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_rows(result) == brute_force_top_k(
        quantised, [vec_id for vec_id in quantised if vec_id % 5 == 0], 7
    )


def test_large_magnitude_vectors_raise_only_when_top_k_score_overflows_int64(spark):
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [4e7]),
        (2, [1e30, 1.0, -1e30]),
        (3, [-1e30]),
        (4, [0.5]),
    ]
    vectors = quantise(make_df(spark, VECTOR_SCHEMA, rows), 64)
    result = top_inner_products(vectors.where("vec_id = 0"), vectors, 3)
    assert collect_sorted_rows(result, "rank", "vec_id", "score") == [
        (1, 1, 163_840_000_000),
        (2, 2, 4096),
        (3, 4, 2048),
    ]
    with pytest.raises(
        SparkRuntimeException, match="query 0 and vector 3 does not fit"
    ):
        top_inner_products(vectors.where("vec_id = 0"), vectors, 4).collect()


def test_prunes_most_block_pairs_of_clustered_vectors(spark):
    points = np.repeat(RNG.integers(-100, 100, (10, 16)), 80, axis=0) + RNG.integers(
        -3, 4, (800, 16)
    )
    vectors = make_df(
        spark, "vec_id long, embedding array<long>", enumerate(points.tolist())
    )
    search_args = vectors.where("vec_id % 4 = 0"), vectors, 5, 64 * 40, 8
    trees, initial_results = run_initial_search(*search_args)
    assert (
        initial_results.selectExpr("sum(size(partners) + 1)").first()[0]
        < 0.2 * trees.count() * initial_results.count()
    )
    expected = brute_force_top_k(
        dict(enumerate(points.tolist())), list(range(0, 800, 4)), 5
    )
    assert collect_sorted_rows(top_inner_products(*search_args)) == expected


def test_search_over_empty_dataset_returns_no_rows(spark):
    assert (
        top_inner_products(
            make_df(spark, VECTOR_SCHEMA, [(1, [1.0])]),
            make_df(spark, VECTOR_SCHEMA, []),
            3,
        ).collect()
        == []
    )

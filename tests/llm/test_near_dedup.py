"""Tests for BagMinHash signatures, weighted Jaccard similarity and near-duplicate clustering against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import near_dedup
from millrace.llm.arrays import splitmix64
from millrace.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from millrace.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from millrace.llm.prefix_filter import find_candidate_components
from millrace.llm.queries import minhash_near_dedup
from millrace.session import BROADCAST_LIMIT_SETTING
from tests.llm.support import TEXT_SCHEMA, connected_component_ids, random_text, words
from tests.support import data_dir, make_df, collect_sorted_rows


def bag(text: str | None) -> Counter:
    tokens = (text or "").lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def make_edited_text(seed: int, length: int, num_edits: int, rng: random.Random) -> str:
    tokens = words(seed, length)
    for position in rng.sample(range(length), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 50, [1] * 40),
        ([3, 7, 1], [5, 6, 1]),
        ([1], [2]),
        ([1000, 1], [700, 1]),
        ([10**9, 5], [9 * 10**8]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    num_trials, num_hashes = 200, 128
    shingles = np.concatenate(
        [
            splitmix64(np.arange(len(counts)) + 100 * n)
            for n in range(num_trials)
            for counts in (one, other)
        ]
    )
    offsets = np.cumsum([0, *[len(one), len(other)] * num_trials])
    signatures = compute_minhash_signatures(
        Bags(shingles, np.array((one + other) * num_trials), offsets), num_hashes
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = jaccard_similarity(
        Counter(dict(enumerate(one))), Counter(dict(enumerate(other)))
    )
    expected_std = np.sqrt(expected * (1 - expected) / num_hashes)
    assert estimates.mean() == pytest.approx(
        expected, abs=4 * expected_std / np.sqrt(num_trials)
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_pairwise_weighted_jaccard_is_exact():
    rng = random.Random(0)
    texts = ["", "a b", "A  b\n", "a " * 30, "a " * 40]
    texts += [make_edited_text(n % 3, 40, n % 4, rng) * (1 + n % 2) for n in range(20)]
    expected = [
        [jaccard_similarity(bag(left), bag(right)) for right in texts] for left in texts
    ]
    assert weighted_jaccard(build_shingle_bags(pa.array(texts), 5)).tolist() == expected


@pytest.mark.parametrize(("tile_rows", "broadcast_limit"), [(1024, 1 << 20), (16, 0)])
def test_clusters_match_all_pairs_comparison(
    spark, set_conf, tile_rows, broadcast_limit
):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(1)
    chain_words = words(5, 300)
    boundary_words = words(6, 104)
    texts = [make_edited_text(1, 100, rng.randint(0, 4), rng) for _ in range(90)]
    texts += [f"{random_text(2, 80)} {random_text(100 + n, n)}" for n in range(2, 60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        "spam " * 50,
        "spam " * 55,
        "spam " * 100,
        None,
        "",
        " ",
        "two words",
        "Two  WORDS",
        "two others",
    ]
    texts += [make_edited_text(3, 20_000, 50, rng) for _ in range(2)]
    rng.shuffle(texts)
    bags = dict(enumerate(map(bag, texts)))
    sizes = {doc_id: shingles.total() for doc_id, shingles in bags.items()}
    candidate_pairs = [
        (a, b) for a, b in combinations(bags, 2) if 0.5 < sizes[a] / sizes[b] < 2
    ]
    expected = connected_component_ids(
        bags,
        [
            (a, b)
            for a, b in candidate_pairs
            if jaccard_similarity(bags[a], bags[b]) >= 0.8
        ],
    )

    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = make_df(
        spark, f"{TEXT_SCHEMA}, kept int, row int", [(*row, 0, 0) for row in rows]
    )
    clusters = cluster_near_duplicates(docs, tile_rows=tile_rows)
    assert collect_sorted_rows(clusters) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]
    expected_rows = [
        (None, "no id", 0, 0),
        *[(root, texts[root], 0, 0) for root in sorted(set(expected.values()))],
    ]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(docs.select(docs.columns[::-1]), clusters),
            *docs.columns,
        )
        == expected_rows
    )


def find_similar_pairs(texts: list[str | None]) -> np.ndarray:
    return np.argwhere(
        np.triu(
            weighted_jaccard(build_shingle_bags(pa.array(texts).fill_null(""), 5))
            >= 0.8,
            1,
        )
    )


def test_prefix_filter_separates_templated_pages_without_splitting_similar_pairs(spark):
    rng = random.Random(2)
    boundary_words = words(6, 104)
    texts = [f"{random_text(2, 100)} {random_text(100 + n, 14)}" for n in range(50)]
    texts += [
        make_edited_text(7 + n % 5, 100, rng.randint(0, 4), rng) for n in range(100)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 12))) for _ in range(200)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        "spam " * 50,
        "spam " * 55,
        None,
        "",
        "two words",
        "Two  WORDS",
    ]
    components = dict(
        find_candidate_components(
            make_df(spark, "id long, text string", list(enumerate(texts))), 0.8, 5
        ).collect()
    )
    assert all(
        components.get(left, left) == components.get(right, right)
        for left, right in find_similar_pairs(texts)
    )
    assert not {*components, *components.values()} & set(range(50))


@pytest.mark.parametrize(
    "own_words", [range(13, 30), range(60, 90)], ids=["one family", "crowded buckets"]
)
def test_clustering_templated_pages_scales_linearly(spark, monkeypatch, own_words):
    rows_compared = spark.sparkContext.accumulator(0)

    def weighted_jaccard_spy(bags):
        rows_compared.add(len(bags.sizes))
        return weighted_jaccard(bags)

    monkeypatch.setattr(near_dedup, "weighted_jaccard", weighted_jaccard_spy)
    texts = [
        f"{random_text(2, 104)} {random_text(100 + n, own_words[n % len(own_words)])}"
        for n in range(1_200)
    ]
    texts += [f"{text} again" for text in texts[:20]] + [
        f"{random_text(2, 104)} {random_text(3, 10)}"
    ]
    clusters = cluster_near_duplicates(
        make_df(spark, TEXT_SCHEMA, list(enumerate(texts))), tile_rows=8
    )
    expected = connected_component_ids(
        range(len(texts)), find_similar_pairs(texts).tolist()
    )
    assert collect_sorted_rows(clusters, "doc_id", "class_id") == sorted(
        expected.items()
    )
    assert len(texts) / 2 < rows_compared.value < 4 * len(texts)


def test_sample_corpus_clusters_match_exact_similarity_join(spark):
    docs = pq.read_table(
        f"{data_dir('sf0.1')}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    bags = {
        doc["doc_id"]: Counter(
            {hash(shingle): n for shingle, n in bag(doc["text"]).items()}
        )
        for doc in docs
    }
    # Prefix filter: under any fixed ordering, bags with Jaccard >= 0.8 share one of their first size // 5 + 1 shingles.
    inverted_index = defaultdict(set)
    for doc_id, shingles in bags.items():
        for shingle in sorted(shingles.elements())[: shingles.total() // 5 + 1]:
            inverted_index[shingle].add(doc_id)
    sizes = {doc_id: shingles.total() for doc_id, shingles in bags.items()}
    prefix_pairs = {
        pair
        for doc_ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(doc_ids), 2)
    }
    candidate_pairs = [
        (a, b)
        for a, b in prefix_pairs
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b])
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        intersection = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        return intersection / (sizes[a] + sizes[b] - intersection) >= 0.8

    expected = connected_component_ids(
        bags, [pair for pair in candidate_pairs if is_near_duplicate(*pair)]
    )
    assert len(set(expected.values())) < len(expected)
    assert collect_sorted_rows(
        minhash_near_dedup(spark, data_dir("sf0.1")), "doc_id", "class_id"
    ) == sorted(expected.items())

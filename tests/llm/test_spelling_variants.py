"""Tests for spelling variant grouping against a brute-force reference that enumerates every edit."""

import random
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from millrace.llm.spelling_variants import (
    build_vocabulary,
    group_variants,
    extract_words,
    build_word_signatures,
)
from tests.llm.plain_spelling import reference_variants
from tests.llm.support import TEXT_SCHEMA
from tests.support import make_df, collect_sorted_rows

VOCABULARY_SCHEMA = "word string, n long"


@pytest.mark.parametrize("parts", [3, 4, 7])
def test_groups_match_reference_for_any_number_of_parts(spark, parts):
    rng = random.Random(parts)
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("ab", repeat=length)
    ]
    words += [
        "".join(rng.choices("abcdeÿ中😀￿", k=rng.randint(1, 5))) for _ in range(3000)
    ]
    counts = {word: rng.choice([1, 2, 10, 20, 20, 200]) for word in words}
    assert collect_sorted_rows(
        group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()), parts=parts)
    ) == reference_variants(counts)


@pytest.mark.parametrize("ratio, steps", [(10, 3), (10, 18), (2, 6)])
def test_variant_chain_resolves_to_root(spark, ratio, steps):
    counts = {"spellin" + "g" * step: ratio**step for step in range(steps + 1)}
    result = group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()), ratio)
    assert collect_sorted_rows(result) == reference_variants(counts, ratio)
    assert set(collect_sorted_rows(result, "root")) == {(max(counts),)}


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abc", k=200_000))
    rows = [
        (None, 5),
        ("lost", None),
        ("lost", 0),
        ("word", 6),
        ("word", 4),
        ("ward", 1),
        (long_word, 30),
        (long_word[1:], 3),
    ]
    vocabulary = make_df(
        spark,
        f"{VOCABULARY_SCHEMA}, form int, other int, root int",
        [(*row, 1, 2, 3) for row in rows],
    )
    assert set(collect_sorted_rows(group_variants(vocabulary))) == {
        ("word", None, "word", 10, 1, None),
        ("ward", "word", "word", 1, 1, 10),
        (long_word, None, long_word, 30, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 30),
    }


def test_long_words_use_same_edit_distance_rule_as_short_words(spark):
    suffixes = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé", repeat=length)
    ]
    counts = {
        prefix + "stem" * 70 + suffix: 1 + 9 * len(suffix)
        for prefix in ("", "a")
        for suffix in suffixes
    }
    assert collect_sorted_rows(
        group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()))
    ) == reference_variants(counts)


def test_empty_vocabulary_returns_no_rows(spark):
    assert group_variants(make_df(spark, VOCABULARY_SCHEMA, [])).collect() == []


def test_anagrams_do_not_cause_signature_skew(spark):
    anagrams = make_df(
        spark,
        VOCABULARY_SCHEMA,
        [("".join(letters), 2) for letters in permutations("letraps")],
    )
    assert (
        build_word_signatures(anagrams, 4)
        .groupBy("signature")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 24
    )


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [None, "", "Éléphant, ÉLéPHANT éléphant;short short", "abc×defg1abc×defg"]
    texts.append("x " * 10**6 + "LASTWORD lastword")
    docs = make_df(
        spark,
        f"{TEXT_SCHEMA}, word int, run int",
        [(n, text, 1, 2) for n, text in enumerate(texts)],
    )
    assert collect_sorted_rows(build_vocabulary(extract_words(docs))) == [
        ("abc×defg", 2),
        ("lastword", 2),
        ("Éléphant", 2),
    ]

"""Tests for the context-mixing model and the unigram baseline."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.context_mixing import (
    Mixer,
    extract_ngrams,
    train_context_mixer,
    with_code_length,
)
from millrace.llm.unigram import count_tokens, with_unigram_score
from tests.llm.support import TEXT_SCHEMA, random_text
from tests.support import make_df, collect_sorted_rows

TRAINING_DOCS = [(n, random_text(n, 200)) for n in range(60)] + [(60, None), (61, "")]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(
        make_df(spark, TEXT_SCHEMA, TRAINING_DOCS), table_bits=18, block_grams=10_000
    )


@pytest.mark.parametrize("context", ["", "ba ko", "zzzz", "é中"])
def test_next_symbol_probabilities_sum_to_one(model, context):
    last_ngram = extract_ngrams(pa.array([context]), model.orders[-1])[0][-1]
    assert np.sum(
        2 ** -model.symbol_bits(last_ngram & ~0xFF | np.arange(256))
    ) == pytest.approx(1, abs=1e-4)


def test_held_out_code_length_is_close_to_entropy(model):
    text = random_text(1000, 3000)
    entropy = 3000 * (math.log2(3) + 2 * math.log2(65))
    untrained = replace(
        model, mixer=Mixer.viewing(Mixer.initial_parameters(len(model.orders)))
    )
    bits, reversed_bits = model.bits(pa.array([text, text[::-1]])).to_pylist()
    assert 0.98 * entropy < bits < 1.15 * entropy
    assert bits - entropy < (untrained.bits(pa.array([text]))[0].as_py() - entropy) / 2
    assert reversed_bits > 1.5 * bits


def test_training_closes_most_of_the_gap_to_entropy(model):
    text = random_text(1000, 3000)
    entropy = 3000 * (math.log2(3) + 2 * math.log2(65))
    untrained = replace(
        model, mixer=Mixer.viewing(Mixer.initial_parameters(len(model.orders)))
    )
    bits, reversed_bits = model.bits(pa.array([text, text[::-1]])).to_pylist()
    assert bits - entropy < (untrained.bits(pa.array([text]))[0].as_py() - entropy) / 2
    assert reversed_bits > 1.5 * bits


def test_model_is_independent_of_partitioning(spark, model):
    retrained = train_context_mixer(
        make_df(spark, TEXT_SCHEMA, TRAINING_DOCS[::-1]).repartition(7),
        table_bits=18,
        block_grams=10_000,
    )
    texts = pa.array([random_text(1001, 100)])
    assert retrained.bits(texts)[0].as_py() == pytest.approx(
        model.bits(texts)[0].as_py(), rel=1e-6
    )


def test_texts_are_scored_independently_without_truncation(spark, model):
    long_text = random_text(2, 1_000_000)
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, "ba", 0),
        (3, "ba", 0),
        (4, long_text, 0),
        (5, long_text + " zzz", 0),
    ]
    scored = with_code_length(make_df(spark, f"{TEXT_SCHEMA}, bits int", rows), model)
    null_bits, empty_bits, short_bits, duplicate_bits, long_bits, longer_bits = (
        bits for _, bits in collect_sorted_rows(scored, "doc_id", "bits")
    )
    assert (
        null_bits == empty_bits > 0
        and short_bits
        == duplicate_bits
        == pytest.approx(model.bits(pa.array(["ba"]))[0].as_py())
    )
    assert longer_bits > long_bits + 20


@pytest.mark.parametrize("table_bits", [0, 10, 22])
def test_context_counts_are_exact_for_any_broadcast_limit(spark, table_bits):
    orders = (0, 2, 6)

    def extract_bit_events(
        text: str | None,
    ) -> list[tuple[list[tuple[bytes, str]], str]]:
        data = b"\xff" * 6 + (text or "").encode() + b"\xfe"
        return [
            (
                [
                    (data[offset - order : offset], f"{data[offset]:08b}"[:bit_index])
                    for order in orders
                ],
                bit,
            )
            for offset in range(6, len(data))
            for bit_index, bit in enumerate(f"{data[offset]:08b}")
        ]

    training_docs = [*TRAINING_DOCS[-8:], (62, "é中\x00")]
    counts = Counter(
        (context, bit)
        for _, text in training_docs
        for contexts, bit in extract_bit_events(text)
        for context in contexts
    )

    def compute_code_length(contexts: list[tuple[bytes, str]], bit: str) -> float:
        log_odds = np.mean(
            [
                math.log((counts[context, "1"] + 0.3) / (counts[context, "0"] + 0.3))
                for context in contexts
            ]
        )
        return math.log2(1 + math.exp(-log_odds if bit == "1" else log_odds))

    trained = train_context_mixer(
        make_df(spark, TEXT_SCHEMA, training_docs), orders, table_bits, block_grams=2000
    )
    averaging_model = replace(
        trained, mixer=Mixer.viewing(Mixer.initial_parameters(len(orders)))
    )
    rows = [
        *training_docs[-4:],
        training_docs[-4],
        (None, random_text(1002, 100)),
        (None, "QXJ 😀 QXJ 😀 QXJ 😀"),
    ]
    scored = with_code_length(
        make_df(spark, "cost long, text string", rows), averaging_model
    ).collect()
    assert Counter((row.cost, row.text) for row in scored) == Counter(rows)
    expected = pytest.approx(
        [
            sum(compute_code_length(*event) for event in extract_bit_events(row.text))
            for row in scored
        ],
        rel=1e-5,
    )
    assert [row.bits for row in scored] == expected
    assert (
        averaging_model.bits(pa.array([row.text or "" for row in scored])).to_pylist()
        == expected
    )


def test_mixer_weights_are_independent_of_broadcast_limit(spark, model):
    bounded_model = train_context_mixer(
        make_df(spark, TEXT_SCHEMA, TRAINING_DOCS), table_bits=8, block_grams=10_000
    )
    assert bounded_model.mixer.weights == pytest.approx(model.mixer.weights, abs=1e-6)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = train_context_mixer(make_df(spark, TEXT_SCHEMA, []), table_bits=10)
    assert model.bits(pa.array(["abc"])).to_pylist() == [32]


@pytest.mark.parametrize(
    ("common_words", "n_training"), [(0, 6), (20, 6), (10**6, 6), (20, 0)]
)
def test_unigram_score_matches_reference(spark, common_words, n_training):
    texts = [
        None,
        " A\x0ba\x1cb É é\xa0x\r\n",
        "x" * 99 + " " + "x" * 99,
        *[random_text(n, 300) for n in range(6)],
        "",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "a")]

    def tokenize(text: str | None) -> list[bytes | None]:
        return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]

    counts = Counter(token for _, text in rows[:n_training] for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = make_df(
        spark, f"{TEXT_SCHEMA}, row string", [(*row, row[1]) for row in rows]
    )
    scored = with_unigram_score(
        docs, count_tokens(make_df(spark, TEXT_SCHEMA, rows[:n_training])), common_words
    ).collect()
    assert len(scored) == len(rows)
    for result in scored:
        token_counts = [counts[token] for token in tokenize(result.row)]
        assert (result.n_tokens, result.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert result.train_tokens == counts.total()
        assert result.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            abs=1e-8,
        )

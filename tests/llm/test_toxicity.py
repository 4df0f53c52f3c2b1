"""Tests for the factorization machine on held-out texts. All insults and group names are fictional."""

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.toxicity import (
    FactorizationMachine,
    fit,
    hash_terms,
    train_toxicity_model,
    with_toxicity_score,
)
from tests.llm.support import TEXT_SCHEMA, random_text
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(5), 0.3, rng.normal(size=5), rng.normal(size=(5, 3))
    )
    pairwise_sum = np.triu(model.factors @ model.factors.T, 1).sum()
    log_odds = model.log_odds(np.arange(5), np.array([0, 0, 5]))
    assert log_odds == pytest.approx(
        [0.3, 0.3 + model.weights.sum() + pairwise_sum / 5]
    )


def test_learns_term_interactions_that_additive_model_misses():
    # Each word is toxic with one group and harmless with the other, so no single term predicts the label.
    pair_labels = {
        ("grubby", "zorks"): 1,
        ("shiny", "quibs"): 1,
        ("grubby", "quibs"): 0,
        ("shiny", "zorks"): 0,
    }
    examples = [
        (f"{a} {random_text(n, 20)} {b}", label)
        for n, ((a, b), label) in enumerate([*pair_labels.items()] * 600)
    ]
    texts = pa.array([text for text, _ in examples])
    labels = np.array([label for _, label in examples])

    def held_out_accuracy(factors: int) -> float:
        terms, offsets = hash_terms(texts[:2000])
        model = fit(np.split(terms, offsets[1:-1]), labels[:2000], factors, epochs=3)
        return np.mean((model.score(texts[2000:]).to_numpy() >= 0.5) == labels[2000:])

    assert held_out_accuracy(factors=8) > 0.95
    assert held_out_accuracy(factors=0) < 0.65


def test_scores_long_empty_and_null_texts(spark):
    train_rows = [
        (n, random_text(n, 60) + (" Grumbleworts!" if n % 5 == 0 else ""))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    docs_df = make_df(
        spark,
        TEXT_SCHEMA,
        [*train_rows, train_rows[0], (400, None), (401, ""), (None, "x")],
    )
    model = train_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    expected = {
        None: 0,
        "": 0,
        random_text(900, 50_000): 0,
        random_text(900, 50_000) + ",GRUMBLEWORT": 1,
        "you grumblewort": 1,
    }
    held_out_df = make_df(
        spark, "text string, score int", [(text, 9) for text in [*expected] * 2]
    )
    scored_rows = with_toxicity_score(held_out_df, model).collect()
    assert len(scored_rows) == 2 * len(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == expected[row.text]
        for row in scored_rows
    )


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_terms": 1}])
def test_score_defaults_to_half_without_training_examples(spark, bound):
    docs_df = make_df(spark, TEXT_SCHEMA, [(1, "some words"), (2, "other words")])
    model = train_toxicity_model(
        docs_df, make_df(spark, LABEL_SCHEMA, [(1, 1), (2, 1)]), **bound
    )
    assert (
        collect_sorted_rows(with_toxicity_score(docs_df, model), "score")
        == [(0.5,)] * 2
    )

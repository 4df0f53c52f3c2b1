"""Tests for the subword quality classifier: feature hashing, scores against a reference, and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm.arrays import split_words
from millrace.llm.quality import (
    hash_word_bigrams,
    hash_subwords,
    train_quality_model,
    with_quality_score,
)
from millrace.llm.queries import quality_scores
from tests.llm.support import TEXT_SCHEMA, random_text, words, write_corpus
from tests.support import data_dir, make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_MODEL_PARAMS = {"buckets": 1 << 14, "shard_bytes": 40_000}


def made_up_text(number: int) -> str:
    """Return clean text for even numbers and low-quality text (suffixed words or keyword stuffing) for odd ones."""
    if number % 2 == 0:
        return random_text(number, 60)
    return " ".join(
        [f"{word}$$" for word in words(number, 60)]
        if number % 4 == 1
        else sorted(words(number, 6) * 10)
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(n, made_up_text(n)) for n in range(400)])
    return docs, make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(400)])


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training, **SMALL_MODEL_PARAMS)


def test_words_share_buckets_only_for_shared_character_ngrams():
    vocabulary = ["a", "é", "where", "here", "中文😀", "x中文"]
    buckets_per_word = hash_subwords(pa.array(vocabulary), 2**31 - 1).to_pylist()
    bucket_by_feature = {}
    for word, buckets in zip(vocabulary, buckets_per_word, strict=True):
        padded = f"<{word}>"
        ngrams = [
            padded[start : start + n]
            for start in range(len(padded))
            for n in (2, 3, 4)
            if start + n <= len(padded)
        ]
        for feature, bucket in zip([(word,), *ngrams], buckets, strict=True):
            assert bucket_by_feature.setdefault(feature, bucket) == bucket
    assert len(set(bucket_by_feature.values())) == len(bucket_by_feature)


def test_model_trained_across_shards_classifies_unseen_texts(spark, model):
    unseen_docs = make_df(
        spark, TEXT_SCHEMA, [(n, made_up_text(n)) for n in range(1000, 1200)]
    )
    assert collect_sorted_rows(
        with_quality_score(unseen_docs, model), "doc_id", "predicted"
    ) == [(n, 1 - n % 2) for n in range(1000, 1200)]


def test_score_matches_softmax_over_mean_embedding_of_full_text(spark, model):
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "x" * 300_000,
        random_text(1, 300_000) + " $$",
        *map(made_up_text, range(8)),
    ]
    docs = make_df(
        spark,
        f"{TEXT_SCHEMA}, score string, label int",
        [(n, text, "old", 7) for n, text in enumerate(texts)],
    )
    for doc_id, score, label, predicted in collect_sorted_rows(
        with_quality_score(docs, model, 0.3).drop("text")
    ):
        text, num_buckets = texts[doc_id] or "", len(model.vectors)
        subwords = (
            hash_subwords(pa.array(text.split(), pa.string()), num_buckets)
            .flatten()
            .to_pylist()
        )
        features = (
            subwords
            + hash_word_bigrams(split_words(pa.array([text])), num_buckets)[0].as_py()
        )
        mean_embedding = model.vectors[features].sum(axis=0, dtype=float) / max(
            len(features), 1
        )
        exp_low, exp_high = np.exp(mean_embedding @ model.weights + model.biases)
        assert (score, predicted, label) == (
            pytest.approx(exp_high / (exp_low + exp_high)),
            score >= 0.3,
            7,
        )


def test_invalid_labels_and_partitioning_do_not_change_model(spark, training, model):
    docs, labels = training
    docs = (
        docs.union(docs)
        .union(make_df(spark, TEXT_SCHEMA, [(None, "text"), (900, "text")]))
        .repartition(7)
    )
    labels = labels.union(
        make_df(
            spark,
            LABEL_SCHEMA,
            [(None, 1), (900, None), (900, 2), (901, 1), (1, 1), (2, 1)],
        )
    )
    np.testing.assert_allclose(
        train_quality_model(docs, labels, **SMALL_MODEL_PARAMS).flat(),
        model.flat(),
        atol=1e-5,
    )


def test_max_examples_limits_training_sample_and_can_be_disabled(training, model):
    unbounded_model = train_quality_model(
        *training, max_examples=None, **SMALL_MODEL_PARAMS
    )
    np.testing.assert_allclose(unbounded_model.flat(), model.flat(), atol=1e-5)
    assert (
        np.count_nonzero(
            train_quality_model(
                *training, max_examples=2, **SMALL_MODEL_PARAMS
            ).vectors.any(axis=1)
        )
        < 1500
    )


def test_training_is_robust_to_label_noise(spark, training):
    rng = random.Random(0)
    noisy_labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, (1 - n % 2) ^ (rng.random() < 0.1)) for n in range(400)],
    )
    unseen_docs = make_df(
        spark, TEXT_SCHEMA, [(n, made_up_text(n)) for n in range(1000, 1200)]
    )
    scored = with_quality_score(
        unseen_docs,
        train_quality_model(training[0], noisy_labels, **SMALL_MODEL_PARAMS),
    )
    assert scored.where("predicted = 1 - doc_id % 2").count() >= 180


def test_untrained_model_scores_one_half_and_empty_texts_train_biases(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(1, None), (2, "")])
    assert (
        collect_sorted_rows(
            with_quality_score(
                docs, train_quality_model(docs, make_df(spark, LABEL_SCHEMA, []))
            ),
            "score",
        )
        == [(0.5,)] * 2
    )
    bias_only_model = train_quality_model(
        docs, make_df(spark, LABEL_SCHEMA, [(1, 0)]), **SMALL_MODEL_PARAMS
    )
    assert (
        collect_sorted_rows(with_quality_score(docs, bias_only_model, 0.3), "predicted")
        == [(0,)] * 2
    )


def test_quality_query_is_accurate_on_held_out_documents(spark):
    scores = quality_scores(spark, data_dir("sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pandas()
    )
    pass_rate = held_out.groupby("quality").predicted.mean()
    assert pass_rate[1] > 0.995 and pass_rate[0] < 0.05


def test_quality_query_does_not_leak_held_out_labels(spark, tmp_path):
    documents = [{"doc_id": n, "text": made_up_text(n)} for n in range(60)]
    results = []
    for flip_labels in (False, True):
        (corpus_dir := tmp_path / str(flip_labels)).mkdir()
        labels = [
            (n, (1 - n % 2) ^ (flip_labels and zlib.crc32(str(n).encode()) % 5 == 0), 0)
            for n in range(60)
        ]
        results.append(
            collect_sorted_rows(
                quality_scores(
                    spark, write_corpus(corpus_dir, documents=documents, labels=labels)
                )
            )
        )
    assert results[0] == results[1]

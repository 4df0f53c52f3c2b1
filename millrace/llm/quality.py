"""Score text quality with supervised subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016), with the character n-grams
of Bojanowski et al. (2017). Words, character n-grams and word bigrams are hashed into an embedding table, each text is
represented by its mean embedding, and a softmax layer outputs class probabilities. Case and punctuation are preserved
because they are quality signals.

Training uses stochastic gradient descent with parameter mixing (McDonald, Hall and Mann, 2010): in each round, every
task runs SGD on one shard from the same initial model, and Spark averages the results. No text is collected to the
driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, octet_length, xxhash64

from millrace.llm.arrays import (
    SHORT_RUN_BYTES,
    DictionaryEncodedWords,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    hash_texts,
    sum_lists,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    iter_text_batches,
)
from millrace.llm.frames import get_num_blocks, hash_to_block, map_text_batches
from millrace.llm.sums import PARTIAL_SUM_SCHEMA, tree_sum, to_partial_sum_batch
from millrace.session import broadcast_if_small, materialize

NGRAM_LENGTHS = (2, 3, 4)
LOW, HIGH = 0, 1

_VECTOR_RATE, _OUTPUT_RATE = 1.0, 0.01
_MIN_STEPS = 1_000


class SubwordClassifier(NamedTuple):
    """One embedding per hash bucket, plus the weights and biases of a two-class softmax layer."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, buckets: int, dimensions: int) -> "SubwordClassifier":
        """Initialize a model with zero embeddings, so that subwords unseen in training carry no signal."""
        weights = np.random.default_rng(0).standard_normal(
            (dimensions, 2), np.float32
        ) / np.float32(dimensions**0.5)
        return cls(
            np.zeros((buckets, dimensions), np.float32),
            weights,
            np.zeros(2, np.float32),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def viewing(self, flat_params: np.ndarray) -> "SubwordClassifier":
        """Return a model of the same shape whose parameters are views into ``flat_params``."""
        params = np.split(
            flat_params, np.cumsum([self.vectors.size, self.weights.size])
        )
        return SubwordClassifier(
            *(new.reshape(old.shape) for new, old in zip(params, self, strict=True))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    buckets: int = 1 << 18,
    dimensions: int = 8,
    rounds: int = 4,
    max_examples: int | None = 20_000,
    shard_bytes: int = 8 << 20,
) -> SubwordClassifier:
    """Train the classifier on the full text of the labelled documents.

    Labels other than 0 and 1, labels without a matching document and rows with a null id are skipped. Rows are
    deduplicated by id, taking the minimum label and the minimum text. Null texts are treated as empty. With no training
    examples, every text scores 0.5. The model is independent of row order and partitioning. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``quality``, where 1 means high quality.
        buckets: Number of hash buckets for words and n-grams.
        dimensions: Embedding size.
        rounds: Number of model averaging rounds. Each round is one epoch, or several for a small shard.
        max_examples: Maximum number of training documents, sampled by a hash of their id. None uses all documents.
        shard_bytes: Approximate text size per shard, in bytes.
    """
    model = SubwordClassifier.untrained(buckets, dimensions)
    examples = _sample_training_examples(docs, labels, max_examples)
    num_examples, total_bytes = examples.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = get_num_blocks(num_examples + (total_bytes or 0), shard_bytes)
    sharded_df = examples.withColumn(
        "shard", hash_to_block("draw", num_shards).cast("int")
    ).repartitionById(num_shards, "shard")
    for round_index in range(rounds if num_examples else 0):
        model = _run_averaging_round(
            model, sharded_df, num_shards, num_examples, round_index, rounds
        )
    return model


def with_quality_score(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``.

    ``predicted`` is 1 if ``score >= threshold``, else 0. No shuffle is needed. The logits are linear in the mean
    embedding, so they are precomputed per bucket and only two values per bucket are broadcast.

    Null, empty and blank texts have a zero embedding and are scored by the biases alone. Runtime is linear in text
    length. Duplicate rows get the same score and empty input gives empty output. Existing ``score`` and ``predicted``
    columns are overwritten; all other columns are preserved.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.vectors.astype(np.float64) @ model.weights, model.biases)
    )

    def predict_proba(texts: pa.Array) -> pa.Array:
        bucket_logits, biases = broadcast_params.value

        def aggregate_logits(feature_lists: pa.ListArray) -> np.ndarray:
            features, offsets = flatten_lists(feature_lists)
            return np.column_stack(
                [
                    sum_lists(bucket_logits.take(features, axis=0), offsets),
                    np.diff(offsets),
                ]
            )

        words = split_words(texts)
        buckets = len(bucket_logits)
        word_totals = aggregate_logits(hash_subwords(words.distinct, buckets)).take(
            words.codes, axis=0
        )
        text_totals = sum_lists(word_totals, words.offsets) + aggregate_logits(
            hash_word_bigrams(words, buckets)
        )
        return pa.array(
            _softmax(text_totals[:, :-1] / np.maximum(text_totals[:, -1:], 1) + biases)[
                :, HIGH
            ]
        )

    scored_df = docs.withColumn(
        "score", map_text_batches(predict_proba, "double", SHORT_RUN_BYTES)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def hash_subwords(words: pa.Array, buckets: int) -> pa.ListArray:
    """Return, for each word, the hash buckets of the word itself and of the character n-grams of ``<word>``."""
    padded_words = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    lengths = pc.utf8_length(padded_words).to_numpy()
    code_points = np.frombuffer(
        flatten_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    starts = lengths_to_offsets(lengths)[:-1]
    remaining = -concat_ranges(-lengths, lengths)

    # One row per character: the buckets of the word and of each n-gram starting there, or -1 if there is none.
    bucket_ids = np.full((len(code_points), 1 + len(NGRAM_LENGTHS)), -1, np.int32)
    bucket_ids[starts, 0] = hash_texts(words) % np.uint64(buckets)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        ngram_hashes = splitmix64(ngram_hashes ^ np.roll(code_points, 1 - length))
        if length in NGRAM_LENGTHS:
            ngram_buckets = (ngram_hashes % np.uint64(buckets)).astype(np.int32)
            bucket_ids[:, 1 + NGRAM_LENGTHS.index(length)] = np.where(
                remaining >= length, ngram_buckets, -1
            )
    counts = 1 + sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return to_list_array(bucket_ids[bucket_ids >= 0], lengths_to_offsets(counts))


def hash_word_bigrams(words: DictionaryEncodedWords, buckets: int) -> pa.ListArray:
    """Return the hash buckets of each text's word bigrams.

    A bigram is hashed by the difference of its word hashes, so all bigrams that repeat a word share one bucket. This
    lets the model generalize from keyword stuffing with one keyword to any other.
    """
    hashes = hash_texts(words.distinct)[words.codes]
    bigram_counts = np.maximum(np.diff(words.offsets) - 1, 0)
    starts = concat_ranges(words.offsets[:-1], bigram_counts)
    return to_list_array(
        (splitmix64(hashes[starts + 1] - hashes[starts]) % np.uint64(buckets)).astype(
            np.int32
        ),
        lengths_to_offsets(bigram_counts),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    """Return the checkpointed training sample with columns ``draw`` (a hash of the id), ``label`` and ``text``."""
    valid_labels = labels.where(col("quality").isin(LOW, HIGH))
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = sampled_labels.withColumn("draw", xxhash64("doc_id"))
    if max_examples is not None:
        sampled_labels = (
            sampled_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy("draw")
            .limit(max_examples)
        )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    return materialize(
        examples.groupBy("draw", "label").agg(
            F.min(make_valid_utf8("text")).alias("text")
        )
    )


def _run_averaging_round(
    model: SubwordClassifier,
    sharded_df: DataFrame,
    num_shards: int,
    num_examples: int,
    round_index: int,
    rounds: int,
) -> SubwordClassifier:
    """Run SGD on each shard starting from ``model``, and average the results weighted by example count."""
    broadcast_params = sharded_df.sparkSession.sparkContext.broadcast(tuple(model))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        initial_model = SubwordClassifier(*broadcast_params.value)
        bags = list(
            _iter_feature_bags(
                shard["text"].combine_chunks(), len(initial_model.vectors)
            )
        )
        rng = np.random.default_rng(round_index)
        labels = shard["label"].to_numpy()
        params = initial_model.flat()
        indices = np.concatenate(
            [
                rng.permutation(len(bags))
                for _ in range(get_num_blocks(_MIN_STEPS, len(bags)))
            ]
        )
        # The learning rate decays linearly to 0 across all rounds.
        learning_rates = (
            1 - (round_index + np.arange(len(indices)) / len(indices)) / rounds
        )
        local_model = initial_model.viewing(params)
        for index, learning_rate in zip(indices, learning_rates.tolist(), strict=True):
            _apply_sgd_step(local_model, *bags[index], labels[index], learning_rate)
        return pa.Table.from_batches(
            [
                to_partial_sum_batch(
                    shard["shard"][0].as_py(), params * (len(bags) / num_examples)
                )
            ]
        )

    averaged_params = tree_sum(
        sharded_df.groupBy("shard").applyInArrow(train_shard, PARTIAL_SUM_SCHEMA),
        num_shards,
        model.flat(),
    )
    broadcast_params.destroy()
    return model.viewing(averaged_params)


def _iter_feature_bags(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    for batch in iter_text_batches(texts, SHORT_RUN_BYTES):
        words = split_words(batch)
        subwords = words.expand(hash_subwords(words.distinct, buckets))
        for feature_lists in zip(
            subwords, hash_word_bigrams(words, buckets), strict=True
        ):
            bucket_ids, counts = np.unique(
                np.concatenate([features.values for features in feature_lists]),
                return_counts=True,
            )
            yield bucket_ids, (counts / counts.sum()).astype(np.float32)


def _apply_sgd_step(
    model: SubwordClassifier,
    features: np.ndarray,
    frequencies: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Update the model in place with one SGD step on a single example's log loss."""
    vectors = model.vectors.take(features, axis=0)
    mean = frequencies @ vectors
    error = -_softmax(mean @ model.weights + model.biases)
    error[label] += 1
    # A long text spreads its gradient over thousands of embeddings. Rescale so that the update to the mean embedding
    # is independent of text length.
    update_scales = frequencies / (frequencies @ frequencies)
    model.vectors[features] = vectors + np.outer(
        update_scales, learning_rate * _VECTOR_RATE * (model.weights @ error)
    )
    model.weights[:] += learning_rate * _OUTPUT_RATE * np.outer(mean, error)
    model.biases[:] += learning_rate * _OUTPUT_RATE * error


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

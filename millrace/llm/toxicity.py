"""Score toxicity with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a linear weight and a latent factor vector. The log odds of a text are the sum of its term weights plus
the pairwise inner products of its term factors. The pairwise interactions capture what a linear model cannot: an insult
and the name of a group may each be non-toxic alone but toxic together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from millrace.llm.arrays import (
    SHORT_RUN_BYTES,
    to_binary_array,
    to_list_array,
    flatten_lists,
    hash_texts,
    sum_lists,
    splitmix64,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
    split_words,
    sigmoid,
)
from millrace.llm.frames import map_text_batches
from millrace.session import materialize

HASH_BITS = 22
# Word prefixes of these lengths are used as terms alongside whole words, so the model generalises across inflections.
STEM_LENGTHS = range(3, 9)

_REPEATED_TERM_SALT = 0x15555
_BATCH_ROWS, _MIN_STEPS = 64, 300
_WEIGHT_RATE = 0.5
_FACTOR_RATE = 0.1
_FACTOR_DECAY = 1e-3
_FACTOR_INIT_SCALE = 0.05


@dataclass
class FactorizationMachine:
    """Model parameters. ``row_of`` maps a term hash to its row in ``weights`` and ``factors``, or -1 if unknown."""

    row_of: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's log odds in linear time, dividing interactions by the term count so they grow linearly."""
        factors = self.factors.take(rows, axis=0)
        self_interactions = sum_lists(np.einsum("ij,ij->i", factors, factors), offsets)
        interactions = (
            np.square(sum_lists(factors, offsets)).sum(axis=1) - self_interactions
        ) / 2
        return (
            self.bias
            + sum_lists(self.weights[rows], offsets)
            + interactions / np.maximum(np.diff(offsets), 1)
        )

    def score(self, texts: pa.Array) -> pa.Array:
        terms, offsets = hash_terms(texts)
        rows = self.row_of[terms]
        known_offsets = offsets - np.searchsorted(np.flatnonzero(rows < 0), offsets)
        return pa.array(sigmoid(self.log_odds(rows[rows >= 0], known_offsets)))


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    factors: int = 8,
    epochs: int = 3,
    max_examples: int = 12_000,
    max_terms: int = 16_000_000,
) -> FactorizationMachine:
    """Train a factorization machine on a bounded sample of the labelled documents, selected by id hash.

    Sampling and hashing of the full texts run on the executors; only the hashed terms are collected to the driver.
    Labels other than 0 and 1, and labels with no matching document, are skipped. Labels are deduplicated by id, and a
    document is toxic if any of its labels is 1. With no training examples, every text scores 0.5.

    Args:
        docs_df: Documents with ``doc_id`` and ``text``.
        labels: Labels with ``doc_id`` and ``toxic``.
        factors: Number of latent factors per term. With 0, the model reduces to logistic regression.
        epochs: Number of passes over the sample; small samples get extra passes.
        max_examples: Maximum number of documents in the sample.
        max_terms: Maximum total number of terms in the sample.
    """
    valid_labels_df = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    candidates_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(candidates_df.orderBy("draw").limit(max_examples)), "doc_id"
    )
    terms = map_text_batches(
        lambda texts: to_binary_array(*hash_terms(texts)), "binary", SHORT_RUN_BYTES
    )
    examples_df = materialize(
        texts_df.withColumn("terms", terms)
        .groupBy("draw", "toxic")
        .agg(F.max("terms").alias("terms"))
    )

    num_terms = octet_length("terms") / np.int32().itemsize
    term_counts = (
        examples_df.select("draw", num_terms.alias("size")).toArrow().sort_by("draw")
    )
    excess_keys = term_counts["draw"].to_numpy()[
        np.cumsum(term_counts["size"].to_numpy()) > max_terms
    ]
    sample = sorted(
        (
            examples_df.where(col("draw") < int(excess_keys[0]))
            if len(excess_keys)
            else examples_df
        ).toLocalIterator()
    )
    targets = np.array([row.toxic for row in sample], np.int64)
    return fit(
        [np.frombuffer(row.terms, np.int32) for row in sample], targets, factors, epochs
    )


def with_toxicity_score(docs_df: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (1 if ``score >= 0.5``, else 0).

    The model's size is bounded by the hash space, so it is broadcast and no shuffle is needed. Null and empty texts are
    scored from the bias alone. Duplicate rows get the same score. Other columns are preserved unless they share a name
    with an output column.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        (model.row_of, model.bias, model.weights, model.factors)
    )
    score = map_text_batches(
        lambda texts: FactorizationMachine(*broadcast_model.value).score(texts),
        "double",
        SHORT_RUN_BYTES,
    )
    return docs_df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's lower-cased alphanumeric words and stems, with per-text offsets.

    A term that occurs more than once in a text also emits a salted hash, making repetition a separate feature.
    """
    tokens = split_words(texts)
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+", " "
        )
    )
    forms = [
        words.distinct,
        *(
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            for length in STEM_LENGTHS
        ),
    ]
    hashes = np.stack(
        [
            splitmix64(hash_texts(form) + np.uint64(salt))
            for salt, form in enumerate(forms)
        ],
        axis=1,
    )
    buckets = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    has_form = pc.utf8_length(words.distinct).to_numpy()[:, None] >= np.array(
        [0, *STEM_LENGTHS]
    )
    terms_per_word = to_list_array(
        buckets[has_form], lengths_to_offsets(has_form.sum(axis=1))
    )

    terms, offsets = flatten_lists(tokens.expand(words.expand(terms_per_word)))
    keys = np.sort(get_parent_indices(np.diff(offsets)) << HASH_BITS | terms)
    keys[1:][keys[1:] == keys[:-1]] ^= _REPEATED_TERM_SALT
    keys.sort()
    starts = find_run_starts(keys)
    return (keys[starts] & ((1 << HASH_BITS) - 1)).astype(np.int32), np.searchsorted(
        starts, offsets
    )


def fit(
    examples: Sequence[np.ndarray], targets: np.ndarray, factors: int, epochs: int
) -> FactorizationMachine:
    """Minimise log loss with mini-batch AdaGrad. Terms that occur in only one example are excluded from the model."""
    rng = np.random.default_rng(0)
    term_index, term_counts = _count_frequent_terms(examples, targets)
    vocab_size = term_counts.shape[1]
    bias = float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)))
    initial_factors = _FACTOR_INIT_SCALE * rng.standard_normal(
        (vocab_size, factors), np.float32
    )
    model = FactorizationMachine(
        term_index, bias, np.zeros(vocab_size), initial_factors
    )
    if not vocab_size:
        return model

    confidence = _compute_term_confidence(
        term_counts, np.bincount(targets, minlength=2)
    )
    weight_accum = np.full(vocab_size, 0.1)
    factor_accum = np.full(vocab_size, 0.01)
    bias_accum = 1.0
    for _ in range(max(_MIN_STEPS, epochs * len(targets) // _BATCH_ROWS)):
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        rows_per_example = [
            rows[rows >= 0] for rows in (term_index[examples[i]] for i in batch_indices)
        ]
        lengths = np.array([len(rows) for rows in rows_per_example])
        rows, offsets, example_indices = (
            np.concatenate(rows_per_example),
            lengths_to_offsets(lengths),
            get_parent_indices(lengths),
        )
        error = targets[batch_indices] - sigmoid(model.log_odds(rows, offsets))

        order = np.argsort(rows)
        term_offsets = np.append(find_run_starts(rows[order]), len(rows))
        active_rows = rows[order[term_offsets[:-1]]]
        example_indices = example_indices[order]
        weight_step = sum_lists(error[example_indices], term_offsets)
        # The gradient for a term's factors is proportional to the sum of the other terms' factors in the same text.
        scaled_error = (error / np.maximum(lengths, 1)).astype(np.float32)
        scaled_factor_sums = scaled_error[:, None] * sum_lists(
            model.factors.take(rows, axis=0), offsets
        )
        self_coefficient = (
            sum_lists(scaled_error[example_indices], term_offsets) + _FACTOR_DECAY
        )
        factor_step = sum_lists(
            scaled_factor_sums.take(example_indices, axis=0), term_offsets
        )
        factor_step -= self_coefficient[:, None] * model.factors[active_rows]

        bias_accum += error.sum() ** 2
        weight_accum[active_rows] += weight_step**2
        factor_accum[active_rows] += np.square(factor_step).sum(axis=1) / max(
            factors, 1
        )
        model.bias += _WEIGHT_RATE * error.sum() / np.sqrt(bias_accum)
        model.weights[active_rows] += (
            _WEIGHT_RATE
            * confidence[active_rows]
            * weight_step
            / np.sqrt(weight_accum[active_rows])
        )
        model.factors[active_rows] += (
            _FACTOR_RATE * factor_step / np.sqrt(factor_accum[active_rows, None])
        )
    return model


def _count_frequent_terms(
    examples: Sequence[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash-to-row index and per-class document frequencies of terms found in at least two examples."""
    term_counts = np.zeros((2, 1 << HASH_BITS), np.min_scalar_type(len(examples)))
    for label, terms in zip(targets, examples, strict=True):
        term_counts[label, terms] += 1
    frequent_terms = np.flatnonzero(term_counts[0] + term_counts[1] > 1)
    term_index = np.full(1 << HASH_BITS, -1, np.int32)
    term_index[frequent_terms] = np.arange(len(frequent_terms))
    return term_index, term_counts[:, frequent_terms].astype(np.int64)


def _compute_term_confidence(
    term_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Score from 0 to 1 how far each term's association with the label exceeds the maximum expected by chance.

    A text has hundreds of terms, but few are informative. Scaling weight updates by this score keeps the rest from
    overfitting the sample. Association is measured by the G statistic of the term's 2x2 contingency table, and the
    chance threshold grows with the vocabulary size.
    """
    g_statistic = 0
    for counts in (term_counts, class_counts[:, None] - term_counts):
        for observed, class_prior in zip(
            counts, class_counts / class_counts.sum(), strict=True
        ):
            g_statistic += (
                2
                * observed
                * np.log((observed + 1e-9) / (class_prior * counts.sum(axis=0) + 1e-9))
            )
    chance_threshold = 2 * np.log(term_counts.shape[1] + 1)
    return g_statistic**4 / (g_statistic**4 + chance_threshold**4)

"""A byte-level language model that predicts one bit at a time by logistic mixing of exact context counts.

Each predictor maps the preceding bytes and the already seen bits of the current byte to a pair of counts. A mixer
takes a weighted sum of their log odds, with the weight set selected by bit position and by the confidence of the
highest-order contexts. An adaptive probability map (APM) then refines the sum. The mixer and APM are trained online
with mini-batch gradient steps and frozen for scoring, so a text's score depends only on the text and training corpus.

An *n-gram* (``gram``) is a symbol and its preceding bytes, packed into an integer whose lowest byte is the symbol. A
*key* is an n-gram masked to one predictor's order, with that order in the highest byte so that contexts never collide.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)

from millrace.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sum_lists,
    lengths_to_offsets,
    find_run_starts,
    sigmoid,
    iter_text_batches,
)
from millrace.llm.frames import (
    get_num_blocks,
    hash_to_block,
    checkpoint_for_join,
    map_text_batches,
    get_unused_column_name,
    text_or_empty,
)
from millrace.session import materialize

# Start-of-text padding and the end-of-text symbol. Neither byte occurs in valid UTF-8.
_BEFORE, _END = 0xFF, 0xFE
_MAX_ORDER = 6
_PRIOR = np.float32(0.3)
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
# For each partial byte, the APM has an interpolation knot at every integer logit within this limit.
_LOGIT_LIMIT = 12
_NUM_KNOTS = 2 * _LOGIT_LIMIT + 2
_INITIAL_LEARNING_RATE = 0.15
_GRAMS_PER_BATCH = 4096


@dataclass
class Mixer:
    """Gated predictor weights, and the corrections that the APM adds to the mixed log odds."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def viewing(cls, parameters: np.ndarray) -> "Mixer":
        return cls(
            parameters[256 * _NUM_KNOTS :].reshape(_NUM_GATES, -1),
            parameters[: 256 * _NUM_KNOTS],
        )

    @staticmethod
    def initial_parameters(num_predictors: int) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(256 * _NUM_KNOTS),
                np.full(_NUM_GATES * num_predictors, 1 / num_predictors),
            ],
            dtype=np.float32,
        )


class _Prediction:
    """Forward pass over a batch of bits: the log odds that each is 1, plus the intermediates needed for gradients."""

    def __init__(
        self,
        mixer: Mixer,
        zero_counts: np.ndarray,
        one_counts: np.ndarray,
        partial_bytes: np.ndarray,
    ) -> None:
        self.inputs = np.log((one_counts + _PRIOR) / (zero_counts + _PRIOR))
        self.gate = np.arange(len(partial_bytes)) % 8
        for predictor in (-1, -2):
            confidence = np.log2(
                zero_counts[:, predictor] + one_counts[:, predictor] + 1
            ).astype(np.int64)
            self.gate = self.gate * _CONFIDENCE_LEVELS + np.minimum(
                confidence, _CONFIDENCE_LEVELS - 1
            )
        self.mixed = np.einsum(
            "ij,ij->i", self.inputs, mixer.weights.take(self.gate, axis=0)
        )

        clipped = np.clip(self.mixed, -_LOGIT_LIMIT, _LOGIT_LIMIT)
        self.fraction = clipped - np.floor(clipped)
        self.knot = (
            partial_bytes * _NUM_KNOTS
            + np.floor(clipped).astype(np.int64)
            + _LOGIT_LIMIT
        )
        low = mixer.corrections.take(self.knot)
        high = mixer.corrections.take(self.knot + 1)
        self.refined = clipped + low + self.fraction * (high - low)


@dataclass(frozen=True)
class CountTable:
    """Sorted keys with the prefix sums (``totals``) of their counts. Symbols that share a bit prefix are contiguous."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "CountTable":
        counts = counts.sort_by("key")
        return cls(counts["key"].to_numpy(), lengths_to_offsets(counts["n"].to_numpy()))

    def extended(self, counts: pa.Table) -> "CountTable":
        if not len(counts):
            return self
        other = CountTable.of(counts)
        positions = np.searchsorted(self.keys, other.keys)
        merged_counts = np.insert(
            np.diff(self.totals), positions, np.diff(other.totals)
        )
        return CountTable(
            np.insert(self.keys, positions, other.keys),
            lengths_to_offsets(merged_counts),
        )

    def seen(self, ngrams: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
        """Return the counts of zeros and ones following the context of each bit and predictor, or 0 if it is unseen."""
        keys, inverse = np.unique(
            np.column_stack(
                [ngrams & _get_ngram_mask(order) | order << 56 for order in orders]
            ),
            return_inverse=True,
        )
        low = self._below(keys & ~0xFF)
        high = self._below((keys | 0xFF) + 1)
        counts = np.empty((2, 8, len(keys)), np.float32)
        for position, bit in enumerate(0x80 >> np.arange(8)):
            middle = self._below(keys & -bit | bit)
            counts[:, position] = middle - low, high - middle
            low = np.where(keys & bit, middle, low)
            high = np.where(keys & bit, high, middle)
        return (
            counts.take(inverse.reshape(-1, len(orders)), axis=2)
            .swapaxes(1, 2)
            .reshape(2, -1, len(orders))
        )

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self.totals[np.searchsorted(self.keys, keys)]


@dataclass(frozen=True)
class ContextCounts:
    """Counts for all contexts: ``common`` is a broadcast table of at most ``limit`` keys, ``rare`` holds the rest."""

    orders: tuple[int, ...]
    common: Broadcast
    rare: DataFrame
    limit: int
    block_grams: int

    def table_for(self, ngrams: np.ndarray) -> CountTable:
        """Collect all counts needed for the given n-grams to the driver."""
        query_df = self.rare.sparkSession.createDataFrame(
            pa.table({"gram": ngrams})
        ).withColumn("block", lit(0))
        return self.common.value.extended(self._rare_for(query_df).toArrow())

    def map_blocks(
        self,
        ngrams_df: DataFrame,
        func: Callable[[pa.Table, CountTable], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each sorted block of distinct n-grams and a table of the counts that the block needs."""
        common = self.common

        def process_block(block: pa.Table, rare_counts: pa.Table) -> pa.Table:
            return func(block.sort_by("gram"), common.value.extended(rare_counts))

        # Partition by context (at most 256 n-grams each), so that a context's counts are fetched only once.
        block_id = hash_to_block(
            shiftright("gram", 8), get_num_blocks(ngrams_df.count(), self.block_grams)
        )
        rare_df = self._rare_for(ngrams_df.select("gram", block_id.alias("block")))
        return (
            ngrams_df.withColumn("block", block_id)
            .groupBy("block")
            .cogroup(rare_df.groupBy("to"))
            .applyInArrow(process_block, schema)
        )

    def _rare_for(self, blocked_df: DataFrame) -> DataFrame:
        contexts = array(
            *[shiftright(key, 8) for key in _build_context_keys(self.orders)]
        )
        required_df = blocked_df.select(
            col("block").alias("to"), explode(contexts).alias("context")
        ).distinct()
        return required_df.join(self.rare, "context").select("to", inline("symbols"))


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model. Its methods score small batches on the driver; use :func:`with_code_length` for a corpus."""

    counts: ContextCounts
    mixer: Mixer

    @property
    def orders(self) -> tuple[int, ...]:
        return self.counts.orders

    def bits(self, texts: pa.Array) -> pa.Array:
        """Return the code length of each text in bits, including its end-of-text symbol."""
        ngrams, offsets = extract_ngrams(texts, self.orders[-1])
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return pa.array(sum_lists(self.symbol_bits(unique_ngrams)[inverse], offsets))

    def symbol_bits(self, ngrams: np.ndarray) -> np.ndarray:
        return _compute_symbol_costs(
            ngrams, self.orders, self.counts.table_for(ngrams), self.mixer
        )


def train_context_mixer(
    docs: DataFrame,
    orders: Sequence[int] = (0, 1, 2, 3, 4),
    table_bits: int = 22,
    block_grams: int = 1 << 19,
) -> ContextMixingModel:
    """Train a model on every byte of the ``text`` column. Nulls are treated as empty; duplicate rows all count.

    Spark counts the distinct n-grams in the corpus and aggregates them into symbol counts per context. Frequent
    contexts are broadcast, and the rest are joined to the blocks of n-grams that need them. Each block then trains a
    mixer online, and the mixers are averaged. With empty input, the model assigns a cost of one bit to every bit.

    Args:
        docs: The training texts.
        orders: The context length in bytes of each predictor: two or more values from 0 to 6.
        table_bits: Limits each broadcast table to ``2 ** table_bits`` times 8 bytes. Does not affect results.
        block_grams: The approximate number of distinct n-grams per task.
    """
    orders = tuple(sorted(set(orders)))
    if len(orders) < 2 or orders[0] < 0 or orders[-1] > _MAX_ORDER:
        raise ValueError(f"orders must be two or more numbers from 0 to {_MAX_ORDER}")
    ngrams_df = materialize(_count_ngrams(docs, orders[-1]))
    # Each entry is an 8-byte key and an 8-byte value.
    counts = _count_contexts(ngrams_df, orders, (1 << table_bits) // 2, block_grams)

    def train_block(block: pa.Table, count_table: CountTable) -> pa.Table:
        block_parameters = _train_mixer_online(
            block["gram"].to_numpy(), block["n"].to_numpy(), orders, count_table
        )
        return pa.table(
            {"index": np.arange(len(block_parameters)), "value": block_parameters}
        )

    mixers_df = counts.map_blocks(ngrams_df, train_block, "index long, value float")
    mean_parameters = (
        mixers_df.groupBy("index").agg(avg("value").alias("value")).toArrow()
    )
    parameters = Mixer.initial_parameters(len(orders))
    parameters[mean_parameters["index"].to_numpy()] = mean_parameters[
        "value"
    ].to_numpy()
    return ContextMixingModel(counts, Mixer.viewing(parameters))


def with_code_length(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add ``bits``, the code length of ``text``, and ``bits_per_byte``, which counts the end-of-text symbol as a byte.

    The cost of each distinct n-gram is computed once. Costs of frequent n-grams are broadcast and summed map-side; the
    rest are looked up with a join, which therefore has no hot keys.

    A null text is scored as an empty one, so it costs only the end-of-text symbol. Duplicate rows get the same score.
    Existing columns are preserved unless they share a name with an added column.
    """
    orders, mixer = model.orders, model.mixer

    def score_block(block: pa.Table, count_table: CountTable) -> pa.Table:
        costs = _compute_symbol_costs(
            block["gram"].to_numpy(), orders, count_table, mixer
        )
        return pa.table({"gram": block["gram"], "n": block["n"], "cost": costs})

    ngrams_df = materialize(_count_ngrams(docs, orders[-1]))
    costs_df = materialize(
        model.counts.map_blocks(
            ngrams_df, score_block, "gram long, n long, cost double"
        )
    )
    min_count = _find_min_common_count(costs_df, lit(1), model.counts.limit)
    common_costs = (
        costs_df.where(col("n") >= min_count)
        .select("gram", "cost")
        .toArrow()
        .sort_by("gram")
    )
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_costs.columns]
    )
    partial_score = map_text_batches(
        lambda texts: _sum_common_ngram_costs(
            texts, orders[-1], *broadcast_costs.value
        ),
        "struct<cost: double, rare: array<long>>",
    )
    if min_count:
        scored_df = _with_joined_bits(
            docs, partial_score, costs_df.where(col("n") < min_count)
        )
    else:
        scored_df = docs.withColumn("bits", partial_score["cost"])
    return scored_df.withColumn(
        "bits_per_byte", col("bits") / (octet_length(text_or_empty()) + 1)
    )


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and per end-of-text symbol, and each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    separator = np.array([_END] + [_BEFORE] * 7, np.uint8)
    padded = np.concatenate(
        [
            separator[1:],
            np.insert(data, np.repeat(offsets[1:], 8), np.tile(separator, len(texts))),
        ]
    )
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    ngrams = windows[padded[7:] != _BEFORE].astype(np.int64)
    ngrams &= _get_ngram_mask(order)
    return ngrams, offsets + np.arange(len(offsets))


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_batch(texts: pa.Array) -> pa.Table:
        ngrams = np.sort(extract_ngrams(texts, order)[0])
        starts = find_run_starts(ngrams)
        return pa.table(
            {"gram": ngrams[starts], "n": np.diff(starts, append=len(ngrams))}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = pa.concat_tables(
                map(count_batch, iter_text_batches(batch["text"]))
            )
            yield from batch_counts.group_by("gram", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "gram long, n_sum long"
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("n_sum").alias("n"))


def _count_contexts(
    ngrams_df: DataFrame, orders: tuple[int, ...], max_entries: int, block_grams: int
) -> ContextCounts:
    key_counts_df = (
        ngrams_df.select(explode(array(*_build_context_keys(orders))).alias("key"), "n")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    by_context = key_counts_df.groupBy(shiftright("key", 8).alias("context"))
    contexts_df = materialize(
        by_context.agg(
            collect_list(struct("key", "n")).alias("symbols"), F.sum("n").alias("n")
        )
    )
    min_count = _find_min_common_count(contexts_df, size("symbols"), max_entries)
    is_common = col("n") >= min_count if min_count else lit(True)
    common_table = CountTable.of(
        contexts_df.where(is_common).select(inline("symbols")).toArrow()
    )
    broadcast_table = ngrams_df.sparkSession.sparkContext.broadcast(common_table)
    return ContextCounts(
        orders,
        broadcast_table,
        contexts_df.where(~is_common).drop("n"),
        max_entries,
        block_grams,
    )


def _find_min_common_count(
    df: DataFrame, entries_per_row: Column, max_entries: int
) -> int:
    """Return the smallest power-of-two lower bound on ``n`` whose rows fit in ``max_entries``, or 0 if all rows fit."""
    histogram_df = df.groupBy(length(F.bin("n"))).agg(F.sum(entries_per_row))
    for bit_length, num_entries in sorted(histogram_df.collect(), reverse=True):
        max_entries -= num_entries
        if max_entries < 0:
            return 1 << bit_length
    return 0


def _sum_common_ngram_costs(
    texts: pa.Array, order: int, common_ngrams: np.ndarray, common_costs: np.ndarray
) -> pa.StructArray:
    """For each text, sum the costs of the n-grams found in the sorted ``common_ngrams`` and list the remaining ones."""
    ngrams, offsets = extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    positions = np.searchsorted(common_ngrams, unique_ngrams)
    is_common = positions < len(common_ngrams)
    is_common[is_common] = (
        common_ngrams[positions[is_common]] == unique_ngrams[is_common]
    )
    costs = np.zeros(len(unique_ngrams))
    costs[is_common] = common_costs[positions[is_common]]
    rare_indices = np.flatnonzero(~is_common[inverse])
    columns = {
        "cost": sum_lists(costs[inverse], offsets),
        "rare": to_list_array(
            ngrams[rare_indices], np.searchsorted(rare_indices, offsets)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _with_joined_bits(
    docs: DataFrame, partial_score: Column, rare_costs_df: DataFrame
) -> DataFrame:
    """Add ``bits``, summed once per distinct text. The totals are broadcast if small, to avoid shuffling the texts."""
    digest = unhex(sha2(text_or_empty(), 256))
    partial_scores_df = docs.select(
        digest.alias("digest"), partial_score.alias("tally")
    ).select("digest", "tally.*")
    deduplicated_df = materialize(partial_scores_df.dropDuplicates(["digest"]))
    rare_df = deduplicated_df.select("digest", explode("rare").alias("gram")).join(
        rare_costs_df, "gram"
    )
    totals_df = (
        deduplicated_df.select("digest", "cost")
        .union(rare_df.select("digest", "cost"))
        .groupBy("digest")
        .agg(F.sum("cost"))
    )
    key_col = get_unused_column_name(docs, "digest")
    bits_col = get_unused_column_name(docs, "cost")
    joined_df = docs.join(
        checkpoint_for_join(totals_df.toDF(key_col, bits_col)),
        digest == col(key_col),
        "left",
    )
    return joined_df.withColumn("bits", col(bits_col)).drop(key_col, bits_col)


def _compute_symbol_costs(
    ngrams: np.ndarray, orders: tuple[int, ...], count_table: CountTable, mixer: Mixer
) -> np.ndarray:
    def score_batch(batch: np.ndarray) -> np.ndarray:
        bits, partial_bytes = _unpack_symbol_bits(batch)
        logits = _Prediction(
            mixer, *count_table.seen(batch, orders), partial_bytes
        ).refined
        return (
            np.log2(1 + np.exp(np.where(bits, -logits, logits)))
            .reshape(-1, 8)
            .sum(axis=1, dtype=np.float64)
        )

    return np.concatenate(
        [score_batch(batch) for batch in _iter_batches(ngrams, _GRAMS_PER_BATCH)]
    )


def _train_mixer_online(
    ngrams: np.ndarray,
    frequencies: np.ndarray,
    orders: tuple[int, ...],
    count_table: CountTable,
) -> np.ndarray:
    """Fit mixer parameters in one shuffled, frequency-weighted epoch of AdaGrad with linear learning rate decay.

    Each symbol is predicted from leave-one-out counts, as if it came from an unseen text. Frequent symbols are split
    across many steps, so that no single update destabilizes the weights.
    """
    repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
    shuffled_indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(ngrams)), repeats)
    )
    sample_weights = (frequencies / repeats / frequencies.mean()).astype(np.float32)
    parameters = Mixer.initial_parameters(len(orders))
    mixer = Mixer.viewing(parameters)
    parameter_indices = Mixer.viewing(np.arange(len(parameters)))
    squared_gradient_sum = 0.1

    batches = list(
        _iter_batches(
            shuffled_indices, int(np.clip(len(shuffled_indices) // 512, 4, 512))
        )
    )
    for batch, learning_rate in zip(
        batches,
        np.linspace(_INITIAL_LEARNING_RATE, 0, len(batches), endpoint=False),
        strict=True,
    ):
        bits, partial_bytes = _unpack_symbol_bits(ngrams[batch])
        zero_counts, one_counts = count_table.seen(ngrams[batch], orders)
        labels = bits.astype(np.float32)
        bit_weights = np.repeat(sample_weights[batch], 8)
        prediction = _Prediction(
            mixer,
            zero_counts - (1 - labels[:, None]),
            one_counts - labels[:, None],
            partial_bytes,
        )
        mixer_error = bit_weights * (labels - sigmoid(prediction.mixed))
        apm_error = bit_weights * (labels - sigmoid(prediction.refined))

        gradient_indices = [
            parameter_indices.weights[prediction.gate].ravel(),
            parameter_indices.corrections[prediction.knot],
            parameter_indices.corrections[prediction.knot + 1],
        ]
        upper_knot_error = apm_error * prediction.fraction
        gradient_terms = [
            (mixer_error[:, None] * prediction.inputs).ravel(),
            apm_error - upper_knot_error,
            upper_knot_error,
        ]
        gradient = np.bincount(
            np.concatenate(gradient_indices),
            np.concatenate(gradient_terms),
            len(parameters),
        )
        squared_gradient_sum = squared_gradient_sum + gradient**2
        parameters += learning_rate * gradient / np.sqrt(squared_gradient_sum)
    return parameters


def _unpack_symbol_bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's eight bits, MSB first, and each bit's partial byte: a leading 1, then the preceding bits."""
    prefixes = ((ngrams[:, None] & 0xFF | 0x100) >> np.arange(7, -1, -1)).ravel()
    return prefixes & 1, prefixes >> 1


def _get_ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _build_context_keys(orders: tuple[int, ...]) -> list[Column]:
    return [
        col("gram").bitwiseAND(_get_ngram_mask(order)).bitwiseOR(order << 56)
        for order in orders
    ]


def _iter_batches(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )

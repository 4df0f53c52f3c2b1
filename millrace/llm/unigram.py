"""Exact word-level unigram scoring with additive smoothing, used as a baseline for other language models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from millrace.llm.arrays import (
    DictionaryEncodedWords,
    to_list_array,
    sum_lists,
    split_words,
    iter_text_batches,
)
from millrace.llm.frames import map_text_batches, get_unused_column_name
from millrace.session import materialize

SMOOTHING = 0.5

# Appended to every text. It cannot collide with a word because words contain no whitespace.
_END_TOKEN = "\n"
_MAX_COMMON_WORD_BYTES = 32


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Return each ``token`` and its count ``n``, including end tokens. Splitting and lower-casing are ASCII-only."""

    def count_batch(texts: pa.Array) -> pa.Table:
        tokens = _tokenize(texts)
        return pa.table(
            {
                "token": tokens.distinct,
                "n": np.bincount(tokens.codes, minlength=len(tokens.distinct)),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = pa.concat_tables(
                map(count_batch, iter_text_batches(batch["text"]))
            )
            yield from batch_counts.group_by("token", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    partial_counts_df = (
        docs_df.select("text")
        .mapInArrow(count_partition, "token string, n_sum long")
        .where(col("n_sum") > 0)
    )
    return partial_counts_df.groupBy("token").agg(F.sum("n_sum").alias("n"))


def with_unigram_score(
    docs_df: DataFrame, vocab_df: DataFrame, max_common_words: int = 1 << 19
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (its log10 probability).

    A token with count c has probability (c + 0.5) / (N + 0.5 (V + 1)), where N and V are the total and distinct token
    counts in ``vocab_df``, as returned by :func:`count_tokens`. Up to ``max_common_words`` short, frequent tokens are
    broadcast and scored map-side; the rest are looked up with a join, which therefore has no hot keys. The limit does
    not affect the results.

    A null or empty text contains only the end token. Duplicate rows get the same score. Other columns are preserved
    unless they share a name with an output column.
    """
    vocab_df = materialize(vocab_df)
    tier = floor(log2("n"))
    tiers_df = vocab_df.groupBy(tier.alias("tier")).agg(
        count("*").alias("distinct"), F.sum("n").alias("n")
    )
    total_tokens, vocab_size, common_tiers = 0, 0, []
    for row in sorted(tiers_df.collect(), reverse=True):
        total_tokens = total_tokens + row.n
        vocab_size = vocab_size + row.distinct
        if vocab_size <= max_common_words:
            common_tiers.append(row.tier)
    is_common = tier.isin(common_tiers) & (
        octet_length("token") <= _MAX_COMMON_WORD_BYTES
    )
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        vocab_df.where(is_common).toArrow().combine_chunks()
    )

    stats_col = get_unused_column_name(docs_df, "tally")
    schema = "struct<n_tokens: long, log_counts: double, rare: array<string>>"
    stats_df = docs_df.withColumn(
        stats_col,
        map_text_batches(
            lambda texts: _score_common_tokens(texts, broadcast_vocab.value), schema
        ),
    ).drop("text")
    row = struct("*").dropFields(stats_col).alias("row")
    indexed_df = materialize(
        stats_df.select(
            monotonically_increasing_id().alias("row_id"), row, f"{stats_col}.*"
        )
    )

    rare_tokens_df = indexed_df.select("row_id", explode("rare").alias("token")).join(
        vocab_df.where(~is_common), "token"
    )
    rare_sums_df = rare_tokens_df.groupBy("row_id").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("n") + SMOOTHING) - np.log10(SMOOTHING)).alias("gain"),
    )
    common_known = (col("n_tokens") - size("rare")).alias("common_known")
    scored_df = indexed_df.select(
        "row_id", "row", "n_tokens", "log_counts", common_known
    ).join(rare_sums_df, "row_id", "left")
    log_total = float(np.log10(total_tokens + SMOOTHING * (vocab_size + 1)))
    result = (
        col("row")
        .withField("n_tokens", col("n_tokens"))
        .withField("n_known", col("common_known") + zeroifnull("rare_known"))
        .withField("train_tokens", lit(total_tokens).cast("long"))
        .withField(
            "base_score",
            col("log_counts") + zeroifnull("gain") - col("n_tokens") * log_total,
        )
    )
    return scored_df.select(result.alias("row")).select("row.*")


def _tokenize(texts: pa.Array) -> DictionaryEncodedWords:
    words = split_words(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return DictionaryEncodedWords(
        dictionary, codes, words.offsets + np.arange(len(words.offsets))
    )


def _score_common_tokens(texts: pa.Array, common_vocab: pa.Table) -> pa.StructArray:
    """Return each text's token count, sum of smoothed log counts (treating rare tokens as unseen), and rare tokens."""
    tokens = _tokenize(texts)
    counts = (
        common_vocab["n"]
        .take(pc.index_in(tokens.distinct, common_vocab["token"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_indices = np.flatnonzero((counts == 0)[tokens.codes])
    columns = {
        "n_tokens": np.diff(tokens.offsets),
        "log_counts": sum_lists(
            np.log10(counts + SMOOTHING)[tokens.codes], tokens.offsets
        ),
        "rare": to_list_array(
            tokens.distinct.take(tokens.codes[rare_indices]),
            np.searchsorted(rare_indices, tokens.offsets),
        ),
    }
    return pa.record_batch(columns).to_struct_array()

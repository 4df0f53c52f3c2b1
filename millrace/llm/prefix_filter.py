"""Split a large group of overlapping texts, such as pages from one template, into near-duplicate candidate components.

Implements the prefix and positional filters of Xiao et al., "Efficient similarity joins for near duplicate detection"
(2008). The tokens of each bag are ordered by ascending document frequency. The overlap of two bags is bounded by the
number of tokens remaining in each from their first common token, so every position in a bag has a ``reach``: the
maximum size of a similar bag whose first common token is at that position. A page's unique tokens sort first, which
leaves its template tokens with too small a reach to match other pages from the same template.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from millrace.llm.arrays import SHORT_RUN_BYTES, iter_text_batches
from millrace.llm.bag_minhash import build_shingle_bags
from millrace.llm.components import connected_components
from millrace.session import broadcast_if_small, materialize

# Ensures that floating-point rounding never underestimates the reach.
_THRESHOLD_TOLERANCE = 1e-3


def find_candidate_components(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return components (``node``, ``root``) that connect all pairs with weighted Jaccard of at least ``threshold``.

    ``texts`` must have a unique ``id`` and a ``text`` (null is treated as empty), and is scanned twice. No pairs are
    generated, so the cost is linear in the word count. Roots and texts that cannot have a near-duplicate are omitted.
    """
    prefixes = materialize(
        _select_prefix_tokens(_explode_shingle_tokens(texts, shingle_words), threshold)
    )
    token_bounds = prefixes.groupBy("token").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("longest_reach")
    )
    is_within_bounds = (col("reach") >= col("least_size")) & (
        col("size") <= col("longest_reach")
    )
    candidates = (
        prefixes.join(broadcast_if_small(token_bounds), "token")
        .where(is_within_bounds)
        .select("token", "id")
    )
    min_id_by_token = broadcast_if_small(
        candidates.groupBy("token").agg(F.min("id").alias("first"))
    )
    return connected_components(
        candidates.join(min_id_by_token, "token").select("id", "first")
    )


def _explode_shingle_tokens(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per ``token`` in each text's shingle bag, with the text's ``id`` and the bag's ``size``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for text_batch in iter_text_batches(batch["text"], SHORT_RUN_BYTES):
                bags, (batch_ids, ids) = build_shingle_bags(
                    text_batch, shingle_words
                ), np.split(ids, [len(text_batch)])
                doc_columns = {
                    "id": np.repeat(batch_ids, bags.sizes),
                    "size": np.repeat(bags.sizes, bags.sizes),
                }
                yield pa.record_batch(
                    {**doc_columns, "token": bags.tokens.view(np.int64)}
                )

    return texts.mapInArrow(explode_batches, "id long, size long, token long")


def _select_prefix_tokens(tokens: DataFrame, threshold: float) -> DataFrame:
    """Return each bag's shared tokens that could be its first common token with a similar bag, with their ``reach``."""
    shared_tokens = (
        tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    suffix_length = row_number().over(
        Window.partitionBy("id").orderBy(desc("holders"), "token")
    )
    # Bags of sizes a and b are similar if and only if their overlap is at least (a + b) * threshold / (1 + threshold).
    reach = suffix_length * (1 + 1 / threshold) - col("size") + _THRESHOLD_TOLERANCE
    with_reach = tokens.join(broadcast_if_small(shared_tokens), "token").select(
        "token", "id", "size", reach.alias("reach")
    )
    return with_reach.where(col("reach") >= threshold * col("size"))

"""Cluster near-duplicate documents by their word shingles, using BagMinHash, LSH banding and exact verification.

1. Compute one signature per text. Documents with identical shingle bags are represented by the one with the lowest id.
2. Split the signatures into bands. Documents that match in any band share a bucket.
3. Within each bucket, merge documents whose full signatures approximately match into *candidate groups*. This prevents
   a common passage from linking unrelated documents.
4. Reload the text of candidate group members only, and compute their exact multiset overlap.
5. Large groups of similar but non-duplicate texts, such as pages generated from one template, are first split by
   :mod:`millrace.llm.prefix_filter`, which introduces no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from millrace.llm.arrays import (
    SHORT_RUN_BYTES,
    to_binary_array,
    flatten_bytes,
    sum_lists,
    splitmix64,
)
from millrace.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    weighted_jaccard,
)
from millrace.llm.components import connected_components
from millrace.llm.frames import (
    checkpoint_for_join,
    map_text_batches,
    checkpoint_summary,
    get_unused_column_name,
)
from millrace.llm.prefix_filter import find_candidate_components
from millrace.llm.tiled_links import SkewedGroupPolicy, link_within_groups
from millrace.session import materialize

MAX_TILE_SHINGLES = 500_000

# Truncate each signature component to two bytes. Collisions only add candidates, which verification filters out.
_SIGNATURE_DTYPE = np.dtype("<u2")
# Reject a pair only if its signature match count is this many standard deviations below that expected at the threshold.
_MARGIN_STD_DEVS = 5
# For up to this many tiles of unconnected signatures or texts, all-pairs comparison is cheaper than the prefix filter.
_CROWDED_BUCKET_TILES = 16
_CROWDED_FAMILY_TILES = 3


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the lowest id in its connected component) and a ``kept`` flag.

    Two documents are linked if the weighted Jaccard similarity of their shingles is at least ``threshold``. Bucket and
    candidate group sizes are not capped. With the defaults, the false negative rate for a pair exactly at the threshold
    is about one in a million.

    Matching ignores case and whitespace. A text with fewer than ``shingle_words`` words only matches texts with the same
    words, and null and empty texts form one cluster. Rows with the same id are treated as one document, using the text
    with the lowest hash; rows with a null id are excluded. Empty input produces no rows, and other columns are ignored.
    """
    texts = docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("version"),
        "text",
    )
    signatures = materialize(
        _compute_signatures(texts, shingle_words, bands * band_rows)
    )
    digest_groups = signatures.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    members = signatures.join(
        checkpoint_for_join(digest_groups.where(col("copies") > 1)), "digest", "left"
    )
    members = members.withColumn("node", coalesce("first", "id"))
    representatives = members.where(col("id") == col("node"))

    buckets = checkpoint_summary(
        _find_candidate_buckets(representatives, bands, band_rows)
    ).withColumn("weight", lit(1 / tile_rows))
    candidates = signatures.join(
        checkpoint_for_join(buckets.select("id").distinct()), "id"
    )
    signature_payloads = candidates.select("id", col("signature").alias("payload"))
    bucket_skew_policy = SkewedGroupPolicy(_CROWDED_BUCKET_TILES, _link_to_group_min)
    candidate_edges = link_within_groups(
        buckets,
        signature_payloads,
        lambda tile: _match_signatures(tile, threshold),
        bucket_skew_policy,
    )

    candidate_groups = _components_to_groups(
        connected_components(candidate_edges)
    ).join(candidates.select("id", "version", "size"), "id")
    weight = least(
        greatest(col("size") / MAX_TILE_SHINGLES, lit(1 / tile_rows)), lit(1.0)
    )
    candidate_groups = checkpoint_for_join(
        candidate_groups.select(
            "group", "id", "version", "size", weight.alias("weight")
        )
    )
    candidate_texts = (
        texts.join(candidate_groups, ["id", "version"], "left_semi")
        .groupBy("id")
        .agg(first("text").alias("payload"))
    )
    candidate_texts = materialize(candidate_texts)

    def match_texts(tile: pa.Array) -> np.ndarray:
        return (
            weighted_jaccard(build_shingle_bags(tile.fill_null(""), shingle_words))
            >= threshold
        )

    def link_skewed_groups(skewed_members: DataFrame) -> DataFrame:
        skewed_members = checkpoint_for_join(skewed_members.drop("group"))
        skewed_texts = candidate_texts.join(skewed_members, "id", "left_semi")
        subgroups = _components_to_groups(
            find_candidate_components(
                skewed_texts.toDF("id", "text"), threshold, shingle_words
            )
        )
        # Among pages generated from one template, the shortest is the most similar to all the others.
        return link_within_groups(
            checkpoint_summary(subgroups.join(skewed_members, "id")),
            skewed_texts,
            match_texts,
            least_by=["size"],
        )

    group_skew_policy = SkewedGroupPolicy(_CROWDED_FAMILY_TILES, link_skewed_groups)
    clusters = connected_components(
        link_within_groups(
            candidate_groups.drop("version"),
            candidate_texts,
            match_texts,
            group_skew_policy,
        )
    )
    cluster_id = coalesce("root", "node")
    return members.join(checkpoint_for_join(clusters), "node", "left").select(
        col("id").alias("doc_id"),
        cluster_id.alias("class_id"),
        (cluster_id == col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per id kept by :func:`cluster_near_duplicates`, plus all rows with a null id."""
    id_counts = docs.groupBy("doc_id").count()
    duplicate_ids = clusters.join(id_counts, "doc_id").where(
        ~col("kept") | (col("count") > 1)
    )
    duplicate_ids = checkpoint_for_join(duplicate_ids.select("doc_id", "kept"))
    repeated_rows = docs.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
    row_col = get_unused_column_name(docs, "row")
    deduplicated = (
        repeated_rows.groupBy("doc_id")
        .agg(min_by(struct("*"), xxhash64("text")).alias(row_col))
        .select(f"{row_col}.*")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, components: int
) -> DataFrame:
    """Return one row per ``id`` with its text ``version`` and its shingle bag's ``digest``, ``size`` and ``signature``."""

    def compute_batch_signatures(text_batch: pa.Array) -> pa.StructArray:
        bags = build_shingle_bags(text_batch, shingle_words)
        signature = (
            compute_minhash_signatures(bags, components)
            .astype(_SIGNATURE_DTYPE)
            .ravel()
        )
        columns = {
            "checksum": sum_lists(
                splitmix64(bags.shingles) * bags.counts.view(np.uint64), bags.offsets
            ).view(np.int64),
            "size": bags.sizes,
            "signature": to_binary_array(
                signature, np.arange(len(text_batch) + 1) * components
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    bag = map_text_batches(
        compute_batch_signatures,
        "struct<checksum: long, size: long, signature: binary>",
        SHORT_RUN_BYTES,
    )
    deduplicated = (
        texts.select("id", struct("version", bag.alias("bag")).alias("text"))
        .groupBy("id")
        .agg(F.min("text"))
    )
    flattened = deduplicated.toDF("id", "text").select(
        "id", "text.version", "text.bag.*"
    )
    digest = struct("checksum", xxhash64("signature").alias("signature_hash"))
    return flattened.select(
        "id", "version", digest.alias("digest"), "size", "signature"
    )


def _find_candidate_buckets(
    signatures: DataFrame, bands: int, band_rows: int
) -> DataFrame:
    """Return ``group`` and ``id`` for LSH buckets with two or more members, deduplicating buckets by member set."""
    band_bytes = band_rows * _SIGNATURE_DTYPE.itemsize
    band_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(bands)
    ]
    bucket_members = signatures.select(explode(array(*band_keys)).alias("group"), "id")
    bucket_stats = bucket_members.groupBy("group").agg(
        F.min("id").alias("least"),
        F.max("id").alias("greatest"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    by_member_set = bucket_stats.where(col("least") < col("greatest")).groupBy(
        "least", "greatest", "members"
    )
    return bucket_members.join(
        checkpoint_for_join(
            by_member_set.agg(F.min("group").alias("group")).select("group")
        ),
        "group",
    )


def _link_to_group_min(members: DataFrame) -> DataFrame:
    """Link each member to the lowest id in its group, skipping the similarity check."""
    group_roots = members.groupBy("group").agg(F.min("id").alias("root"))
    return members.join(checkpoint_for_join(group_roots), "group").select("id", "root")


def _components_to_groups(components: DataFrame) -> DataFrame:
    """Return ``id`` and ``group`` for every node of the connected components, including the roots."""
    return components.union(components.select("root", "root").distinct()).toDF(
        "id", "group"
    )


def _match_signatures(tile: pa.Array, threshold: float) -> np.ndarray:
    signatures = flatten_bytes(tile)[0].view(_SIGNATURE_DTYPE).reshape(len(tile), -1)
    components = signatures.shape[1]
    min_matches = components * threshold - _MARGIN_STD_DEVS * np.sqrt(
        components * threshold * (1 - threshold)
    )
    chunks = np.split(signatures, range(16, len(signatures), 16))
    return np.concatenate(
        [
            (chunk[:, None] == signatures).sum(axis=2, dtype=np.uint16)
            >= int(min_matches)
            for chunk in chunks
        ]
    )

"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenized in parallel. A chunk may start inside a pre-token, so
its first boundaries may be wrong. However, the split pattern has no lookbehind, so two adjacent chunks are synchronized
from the first boundary they share. The text is reassembled into segments at these split points (the ``seam`` column),
and the segments are encoded in parallel. If an overlap has no shared boundary, the segment extends to the next one.
"""

import base64
import unicodedata
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    lag,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
)

from millrace.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    iter_text_batches,
)
from millrace.llm.frames import get_unused_column_name, text_or_empty

# Pre-tokens: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary this close to the end of a chunk may be an artifact of truncation.
_CHUNK_BOUNDARY_MARGIN = 3
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = (
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}}+"
)
_DECODE_BATCH_SIZE = 1024


def read_vocabulary(ranks_file: str) -> list[bytes]:
    """Read lines of base64 token and rank into a list of token bytes indexed by id. Unused ids map to empty bytes."""
    lines = [
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    ]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Sequence[bytes],
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Special tokens are encoded as ordinary text.

    Texts that fit in one chunk are encoded without a shuffle. Longer texts are shuffled, and identical ones are encoded
    only once. Null and empty texts produce no ids. Duplicate rows and other columns are preserved, except that an
    existing ``ids`` column is replaced. Empty input produces empty output.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    ranks = docs_df.sparkSession.sparkContext.broadcast(
        {token: rank for rank, token in enumerate(vocabulary) if token}
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _SegmentEncoder(ranks.value)
        for segments in (
            sub_batch for batch in batches for sub_batch in iter_text_batches(batch)
        ):
            ids = [encoder.encode(segment) for segment in segments.to_pylist()]
            yield to_list_array(
                np.concatenate(ids).astype(np.int32),
                lengths_to_offsets([len(seq) for seq in ids]),
            )

    is_long = length(text_or_empty()) > chunk_chars
    digest = sha2("text", 256)
    chunks_df = _split_into_chunks(
        docs_df.where(is_long).select(digest.alias("key"), "text"), chunk_chars, overlap
    ).distinct()
    segments_df = _align_chunks_to_segments(chunks_df, chunk_chars, overlap).select(
        "key", "segment", encode("text").alias("ids")
    )
    key_col = get_unused_column_name(docs_df, "key")
    ids_col = get_unused_column_name(docs_df, "joined")
    encoded_df = (
        segments_df.groupBy("key")
        .agg(flatten(_collect_ordered("segment", "ids")))
        .toDF(key_col, ids_col)
    )

    long_df = docs_df.where(is_long).join(
        encoded_df.hint("merge"), digest == col(key_col)
    )
    short_df = docs_df.where(~is_long).withColumn("ids", encode("text"))
    return short_df.union(
        long_df.withColumn("ids", col(ids_col)).drop(key_col, ids_col)
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``ids``, skipping null and unknown ids.

    The result is binary because a truncated id sequence may not be valid UTF-8. A null list decodes to empty bytes.
    """
    tokens = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array([*vocabulary, b""], pa.binary())
    )
    unk_id = len(vocabulary)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                ids, offsets = flatten_lists(
                    batch[start : start + _DECODE_BATCH_SIZE], unk_id
                )
                data, byte_offsets = flatten_bytes(
                    tokens.value.take(
                        np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
                    )
                )
                yield to_binary_array(data, byte_offsets[offsets])

    return encoded_df.withColumn("decoded", decode("ids"))


class _SegmentEncoder:
    """Encodes each pre-token of a segment independently."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, segment: str) -> np.ndarray:
        """Encode a segment with tiktoken. Very long whitespace runs bypass the split pattern as single pre-tokens."""
        parts, start = [], 0
        for match in (
            regex.finditer(_LONG_WHITESPACE_PATTERN, segment)
            if len(segment) >= _LONG_WHITESPACE_CHARS
            else ()
        ):
            # The last whitespace character before a word belongs to a separate pre-token.
            end = match.end() - (match.end() < len(segment))
            parts += [
                (self._splitting, start, match.start()),
                (self._encoding("(?s).+"), match.start(), end),
            ]
            start = end
        parts.append((self._splitting, start, len(segment)))
        return np.concatenate(
            [
                enc.encode_to_numpy(segment[lo:hi], disallowed_special=())
                for enc, lo, hi in parts
            ]
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``key``, 0-based ``chunk`` and ``text`` per chunk. A single lookahead regex pass keeps this linear-time."""
    pattern = lit(f"(?s)(?=(.{{1,{chunk_chars + overlap}}}+)).{{1,{chunk_chars}}}+")
    return texts_df.select(
        "key", posexplode(regexp_extract_all("text", pattern, 1)).alias("chunk", "text")
    )


def _align_chunks_to_segments(
    chunks_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``key``, ``segment`` and ``text``, splitting each text at the first boundary adjacent chunks share."""

    @arrow_udf("array<int>")
    def find_boundaries(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_safe_boundaries(text.as_py(), overlap, chunk_chars)
                for text in texts
            ],
            pa.list_(pa.int32()),
        )

    window = Window.partitionBy("key").orderBy("chunk")
    body = left("text", lit(chunk_chars))
    boundaries_df = chunks_df.select(
        "key", "chunk", body.alias("body"), find_boundaries("text").alias("own")
    )
    shared = array_intersect(
        "own", transform("earlier", lambda position: position - chunk_chars)
    )
    splits_df = boundaries_df.withColumn("earlier", lag("own").over(window)).withColumn(
        "seam", array_min(shared)
    )

    # Text before a chunk's split point belongs to the previous segment.
    split_pos = coalesce("seam", lit(0))
    exploded = posexplode(
        array(substr("body", split_pos + 1), left("body", split_pos))
    ).alias("is_before", "part")
    parts_df = splits_df.withColumn("seams", count("seam").over(window)).select(
        "key", "chunk", "seams", exploded
    )
    numbered_df = parts_df.where(col("part") != "").withColumn(
        "segment", col("seams") - col("is_before")
    )
    grouped = numbered_df.repartition("key", "segment").groupBy("key", "segment")
    return grouped.agg(concat_ws("", _collect_ordered("chunk", "part")).alias("text"))


def _find_safe_boundaries(chunk: str, head_end: int, tail_start: int) -> list[int]:
    """Find pre-token boundaries in a chunk's two overlaps where the text can be split without changing its token ids.

    Excludes boundaries after whitespace, which matches differently at the end of a text, and boundaries next to
    unassigned Unicode code points, which regex engines may classify differently depending on their Unicode version.
    """
    ends = (match.end() for match in regex.finditer(SPLIT_PATTERN, chunk))
    return [
        end
        for end in ends
        if (end < head_end or end >= tail_start)
        and end < len(chunk) - _CHUNK_BOUNDARY_MARGIN
        and not chunk[end - 1].isspace()
        and "Cn" not in map(unicodedata.category, chunk[end - 1 : end + 1])
    ]


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]

"""Split documents into pieces of token ids and pack the pieces into fixed-capacity sequences."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
)
from millrace.llm.frames import (
    get_num_blocks,
    hash_to_block,
    checkpoint_for_join,
    checkpoint_summary,
)
from millrace.llm.packing_plan import Slot, plan_packing
from millrace.llm.word_tokens import WordEncoder
from millrace.operators.running import running_sum, with_running_columns
from millrace.session import materialize

SEQUENCE_CAPACITY = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

_RANK_BLOCK_ROWS = 8192
_TEXT_BATCH_BYTES = 2 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into ``capacity``-sized pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text produces one piece containing only ``end_id``. Every
    row produces its own pieces, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Validate the tokenizer on the driver so an unsupported one fails fast instead of in every task.
    WordEncoder(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @arrow_udf("array<binary>")
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_broadcast.value)
        for texts in (
            text_batch
            for batch in batches
            for text_batch in iter_text_batches(batch, _TEXT_BATCH_BYTES)
        ):
            ids, offsets = flatten_lists(encoder.encode(texts))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            piece_counts = -(-np.diff(offsets) // capacity)
            piece_starts = np.repeat(
                offsets[:-1], piece_counts
            ) + capacity * concat_ranges(0, piece_counts)
            yield to_list_array(
                to_binary_array(
                    ids.astype(TOKEN_ID_DTYPE), np.append(piece_starts, len(ids))
                ),
                lengths_to_offsets(piece_counts),
            )

    pieces = docs.select(
        "doc_id", posexplode(tokenize_and_split("text")).alias("piece", "ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    num_groups: int = 512,
    small_piece_ratio: float = 1 / 4,
) -> DataFrame:
    """Bin-pack pieces into sequences, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Only the ``length`` histogram is collected for the planner, and the plan size is bounded by the capacity. Each piece
    is matched to a slot by its rank among pieces of the same length. Ranks are computed in blocks so that a very common
    length does not cause skew. Only keys and lengths are ranked; token ids are checkpointed and joined back afterwards.

    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, and duplicate rows are placed separately.
    Empty input produces empty output. Other columns are preserved unless an added column has the same name.

    Args:
        pieces: DataFrame with ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``.
        capacity: Maximum number of tokens per sequence.
        num_groups: Number of equal-sized groups within which the lengths of large pieces are rounded up.
        small_piece_ratio: Pieces up to this fraction of the capacity fill the remaining space using best fit.
    """
    sort_key = xxhash64("doc_id", "piece").alias("order")
    row_key = monotonically_increasing_id().alias("key")
    keyed_pieces = materialize(
        pieces.select(row_key, "length", sort_key, struct("*").alias("row"))
    )
    piece_lengths = checkpoint_summary(keyed_pieces.drop("row"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = np.array(
        plan_packing(histogram, capacity, num_groups, small_piece_ratio), np.int64
    ).reshape(-1, len(Slot._fields))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Slot._fields)
    )

    block_counts_sql = ", ".join(
        str(get_num_blocks(histogram.get(length, 0), _RANK_BLOCK_ROWS))
        for length in range(capacity + 1)
    )
    with_blocks = piece_lengths.withColumn(
        "block", hash_to_block("order", expr(f"array({block_counts_sql})[length]"))
    )
    rank_spec = {"rank": running_sum(lit(1), inclusive=False)}
    ranked = with_running_columns(
        with_blocks, ["length"], ["block", "order"], rank_spec, col("block")
    )
    rank_in_slot = col("rank") - col("first_rank")
    with_slots = ranked.join(broadcast(slots), "length").where(
        (rank_in_slot >= 0) & (col("rank") < col("end_rank"))
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    assignments = with_slots.select(
        "key", sequence_id.alias("sequence_id"), offset.alias("offset")
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        keyed_pieces.join(checkpoint_for_join(assignments), "key")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )

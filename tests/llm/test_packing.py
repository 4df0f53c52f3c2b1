"""Tests for word-level tokenisation, packing plans and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import word_tokens
from millrace.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from millrace.llm.packing_plan import group_linearly, plan_packing
from millrace.llm.queries import (
    WORD_TOKENIZER,
    build_packing_layout,
    get_tokenizer_path,
)
from tests.llm.support import TEXT_SCHEMA, random_text
from tests.support import make_df

TOKENIZER_JSON = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = word_tokens.WordEncoder(TOKENIZER_JSON)
FRAGMENTS = [
    *"aZ.,'s \n\t\x1c\x85\xa0éÉßΣςя中1😀\u0301\u2003",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
    "'ll",
]


def validate_and_count_sequences(
    histogram: dict[int, int], capacity: int, num_groups: int, small_share: float
) -> int:
    """Assert that the plan assigns every piece exactly once with no gaps, and return the number of sequences."""
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    for slot in plan_packing(histogram, capacity, num_groups, small_share):
        for rank in range(slot.first_rank, slot.end_rank):
            sequence_index, position = divmod(rank - slot.first_rank, slot.per_sequence)
            sequences[slot.first_sequence + sequence_index].append(
                (slot.first_offset + position * slot.length, slot.length)
            )
            ranks[slot.length].append(rank)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert_gapless(sequences, capacity)
    return len(sequences)


def assert_gapless(sequences: dict[int, list[tuple[int, int]]], capacity: int) -> None:
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_encoder_matches_reference_tokenizer(texts):
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(monkeypatch):
    texts = pa.array([random_text(1, 50), random_text(2, 50)])
    expected = ENCODER.encode(texts)
    monkeypatch.setattr(word_tokens, "CACHE_BYTES", 0)
    assert ENCODER.encode(texts) == expected


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word-level"):
        word_tokens.WordEncoder(
            Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
        )


def test_linear_grouping_builds_equal_size_groups_and_rounds_lengths_up():
    groups = group_linearly({9: 1, 8: 3, 7: 1, 5: 4}, 3)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.integers(1, 12),
    st.sampled_from([0, 0.25, 1]),
)
def test_plan_is_always_a_valid_packing(histogram, num_groups, small_share):
    validate_and_count_sequences(histogram, 40, num_groups, small_share)


def test_configuration_packing_uses_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert validate_and_count_sequences(histogram, 100, 50, small_share=0.1) == 900
    assert validate_and_count_sequences(histogram, 100, 50, small_share=1) == 1100


def test_plan_is_near_optimal_and_stays_small_at_scale():
    rng = random.Random(0)
    histogram = Counter(
        min(int(rng.lognormvariate(4.2, 0.9)) + 1, 256) for _ in range(20_000)
    )
    assert (
        validate_and_count_sequences(histogram, 256, 128, 0.25)
        <= 1.005 * sum(k * n for k, n in histogram.items()) / 256
    )
    assert (
        len(
            plan_packing(
                {length: count * 10**9 for length, count in histogram.items()},
                256,
                128,
                0.25,
            )
        )
        < 2_000
    )


def test_layout_covers_all_tokens_of_edge_case_documents(spark):
    texts = [
        None,
        "",
        " \n",
        "a " * 2047,
        "a " * 2048,
        random_text(0, 30_000),
        *[random_text(n, 20 * n) for n in range(1, 30)],
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(2048, len(ids), 2048))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(piece_ids),
                    zlib.crc32(piece_ids.tobytes()),
                )
            )

    layout = build_packing_layout(
        make_df(
            spark, f"{TEXT_SCHEMA}, length int, ids int", [(*row, 1, 1) for row in rows]
        )
    ).collect()
    assert Counter(tuple(row[:5]) for row in layout) == Counter(expected)
    sequences = defaultdict(list)
    for row in layout:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert_gapless(sequences, 2048)
    assert len(sequences) <= sum(row.length for row in layout) // 2048 + 2


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(n, random_text(n, n)) for n in range(20)])
    packed = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(WORD_TOKENIZER), 16).selectExpr(
            "*", "1 AS offset"
        ),
        16,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark, "doc_id long, piece int, length long", [(1, 0, 17), (2, 0, None)]
            ),
            16,
        )

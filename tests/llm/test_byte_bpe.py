"""Tests that chunked byte-level BPE encoding matches whole-text encoding and round-trips."""

import random

import pytest
import tiktoken

from millrace.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from millrace.llm.queries import BYTE_RANKS, get_tokenizer_path
from tests.llm.support import TEXT_SCHEMA, random_text
from tests.support import make_df, collect_sorted_rows

VOCABULARY = read_vocabulary(get_tokenizer_path(BYTE_RANKS))
RANKS = {token: rank for rank, token in enumerate(VOCABULARY)}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
FRAGMENTS = [
    *"'''  \n\n\r\t\x1c\xa0lsre1.é中😀\u0301\0\U00016d43",
    "'ll",
    "word",
    "x" * 40,
    " " * 30,
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(7, 7), (16, 8), (50, 2), (32_768, 256)]
)
def test_chunked_encoding_matches_whole_text_encoding(spark, chunk_chars, overlap):
    rng = random.Random(chunk_chars)
    texts = [None, "", "a" * 3 * chunk_chars, random_text(0, chunk_chars)]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 80))) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    docs = make_df(
        spark, f"{TEXT_SCHEMA}, ids int, key int", [(*row, 1, 2) for row in rows]
    )
    result = decode_ids(
        encode_texts(docs, VOCABULARY, chunk_chars, overlap), VOCABULARY
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == REFERENCE_ENCODING.encode_ordinary(row.text or "")
        assert (row.decoded, row.key) == ((row.text or "").encode(), 2)


def test_long_whitespace_run_round_trips(spark):
    docs = make_df(spark, TEXT_SCHEMA, [(1, "a" + " " * 2_000_000 + "b")])
    result = decode_ids(encode_texts(docs, VOCABULARY), VOCABULARY)
    assert result.where("decoded = CAST(text AS BINARY)").count() == 1


def test_long_run_splitting_matches_tiktoken(spark):
    # Regex engines disagree on whether U+0558 is a letter, depending on their Unicode version.
    texts = [
        "-" * 201_000 + " a\u0558's",
        "a" + " " * 150_000 + "\u0558's" + "\n" * 150_000 + "b" + "\xa0" * 100_000,
    ]
    actual = collect_sorted_rows(
        encode_texts(make_df(spark, TEXT_SCHEMA, enumerate(texts)), VOCABULARY),
        "doc_id",
        "ids",
    )
    assert [ids for _, ids in actual] == list(
        map(REFERENCE_ENCODING.encode_ordinary, texts)
    )


def test_long_letter_digit_and_punctuation_runs_round_trip(spark):
    docs = make_df(spark, TEXT_SCHEMA, enumerate(char * 1_500_000 for char in "a1-"))
    assert (
        decode_ids(encode_texts(docs, VOCABULARY), VOCABULARY)
        .where("decoded = CAST(text AS BINARY)")
        .count()
        == 3
    )


def test_decoding_skips_unknown_ids(spark):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([RANKS[b"\xc3"], -1, None, 10**6],)]
    )
    assert collect_sorted_rows(decode_ids(ids_df, VOCABULARY), "decoded") == [
        (b"",),
        (b"",),
        (b"\xc3",),
    ]

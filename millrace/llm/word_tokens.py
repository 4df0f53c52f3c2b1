"""Batch-encode texts with a word-level BPE tokenizer, caching the token ids of each distinct word."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import to_list_array, lengths_to_offsets, split_words

CACHE_BYTES = 48 << 20

# Lower-case Latin, Greek and Cyrillic letters. Normalisation and splitting leave words made of these unchanged.
_PLAIN_WORD_PATTERN = "[a-zß-öø-ÿα-ωа-я]+"
_WORDS_PER_BATCH = 512
_PROBE_TEXT = "The  naïve Word, it's\nÉTÉ: straße, λόγος. слово 1234 a.b"


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    The tokenizer must be a byte-level BPE that lower-cases, drops whitespace and splits punctuation from words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        letters = "".join(
            re.findall(_PLAIN_WORD_PATTERN, "".join(map(chr, range(0x500))))
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in letters
        }
        self._forget()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer must be a word-level BPE that lower-cases and drops white space"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        # "Word," encodes to the same ids as "word" and ",", which are more likely to be cached.
        lowercased = pc.ascii_lower(words.distinct)
        separated = pc.replace_substring(
            pc.replace_substring(lowercased, ".", " ."), ",", " ,"
        )
        is_simple = pc.match_substring_regex(
            lowercased, f"^{_PLAIN_WORD_PATTERN}[.,]?$"
        )
        parts = split_words(pc.if_else(is_simple, separated, words.distinct))
        return words.expand(
            parts.expand(self._look_up(parts.distinct.cast(pa.string())))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Build the hash table from the few requested words and probe it with the larger cache to keep the table small.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(cache_misses), f"^{_PLAIN_WORD_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        for encode_fn, positions in (
            (self._encode_plain, cache_misses[is_plain]),
            (self._encode_any, cache_misses[~is_plain]),
        ):
            new_words = words.take(positions)
            batches = itertools.batched(
                new_words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH
            )
            cache_indices[positions] = len(self._words) + np.arange(len(positions))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *map(encode_fn, batches)])
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: tuple[str, ...]) -> pa.ListArray:
        """Fast path for plain words: map them to the byte-level alphabet and call the BPE model directly."""
        tokens_per_word = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self._byte_spelling).split(" "),
            )
        )
        ids = np.array(
            [token.id for tokens in tokens_per_word for token in tokens], np.uint32
        )
        return to_list_array(
            ids, lengths_to_offsets([len(tokens) for tokens in tokens_per_word])
        )

    def _encode_any(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

"""Arrow and NumPy helpers for processing a batch of rows within a task."""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in sub-batches of about this size, so temporary arrays do not grow with the Arrow batch size.
# Operations that produce several values per word use the smaller size.
RUN_BYTES, SHORT_RUN_BYTES = 4 << 20, 1 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    changed = np.arange(len(keys[0])) == 0
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize several arrays into one binary value, so that a block can be shuffled as a single row."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(payload)) as arrays:
        return list(arrays.values())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(
    lists: pa.ListArray, fill_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists to values and offsets. Null lists count as empty, and null values become ``fill_value``."""
    return lists.flatten().fill_null(fill_value).to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by slicing ``data`` at ``offsets``, which are measured in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that contains no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = RUN_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in batches of about ``batch_bytes``. Nulls become empty strings, and no text is split."""
    # With its own allocator, Arrow could not reuse memory freed by NumPy, so their peak usage would add up.
    pa.set_memory_pool(pa.system_memory_pool())
    texts = texts.fill_null("")
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // batch_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]
    # Python workers are reused across tasks, so release memory that Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each short text that is stable across processes."""
    data, offsets = flatten_bytes(texts)
    return splitmix64(
        sum_lists(splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets)
    )


class DictionaryEncodedWords(NamedTuple):
    """Texts stored as lists of indices into a word dictionary, so that each distinct word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, per_word: pa.ListArray) -> pa.ListArray:
        """Return one list per text by concatenating the ``per_word`` entries of its words."""
        expanded = per_word.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. The input must not contain nulls."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy()
    empty = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return DictionaryEncodedWords(
        encoded.dictionary,
        np.delete(codes, empty),
        offsets - np.searchsorted(empty, offsets),
    )

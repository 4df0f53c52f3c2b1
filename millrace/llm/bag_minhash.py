"""Bags (multisets) of word shingles, their BagMinHash signatures, and their exact weighted Jaccard similarity.

Signatures follow Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018). Weights are counts, so the
discrete weight levels are integers. Each shingle has a unit-rate Poisson process for every level up to its count. Each
arrival is assigned to a random signature component, which keeps its earliest arrival. The probability that two
signatures match in a component equals the weighted Jaccard similarity of their bags.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    hash_texts,
    sum_lists,
    splitmix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    split_words,
)

_BAGS_PER_BATCH = 256
_COLUMNS_PER_BATCH = 512


class Bags(NamedTuple):
    """The distinct shingle hashes and counts of each text, stored as flat arrays with per-text offsets."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return sum_lists(self.counts, self.offsets)

    @property
    def tokens(self) -> np.ndarray:
        """The bags expanded to sets and flattened, with a distinct token for the n-th occurrence of each shingle."""
        return np.repeat(self.shingles, self.counts) ^ splitmix64(
            concat_ranges(0, self.counts)
        )

    def take(self, indices: np.ndarray) -> "Bags":
        lengths = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return Bags(
            self.shingles[positions],
            self.counts[positions],
            lengths_to_offsets(lengths),
        )


def build_shingle_bags(texts: pa.Array, ngram_size: int) -> Bags:
    """Count the lowercased word n-grams of each text. A text shorter than ``ngram_size``, even empty, is one shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    hashes = hash_texts(pc.utf8_lower(words.distinct))[words.codes]
    hashes = np.insert(
        hashes, np.repeat(words.offsets[1:], np.maximum(ngram_size - lengths, 0)), 0
    )
    lengths = np.maximum(lengths, ngram_size)

    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = (
            splitmix64(ngram_hashes) ^ hashes[shift : shift + len(ngram_hashes)]
        )
    sizes = lengths - ngram_size + 1
    shingles = ngram_hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[start:end].sort()
    starts = find_run_starts(get_parent_indices(sizes), shingles)
    return Bags(
        shingles[starts],
        np.diff(starts, append=len(shingles)),
        np.searchsorted(starts, offsets),
    )


def compute_minhash_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute one signature of ``num_hashes`` 64-bit values per bag.

    Processes are simulated only up to a time horizon by which every component has most likely had an arrival. Bags with
    unfilled components are retried with twice the horizon, so the result does not depend on it.
    """
    sizes = bags.sizes
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)
    horizons = num_hashes * (np.log(num_hashes) + 2) / sizes
    for start in range(0, len(sizes), _BAGS_PER_BATCH):
        pending = np.arange(start, min(start + _BAGS_PER_BATCH, len(sizes)))
        while len(pending):
            min_times = _compute_first_arrival_times(
                bags.take(pending), horizons[pending], num_hashes
            )
            signatures[pending] = splitmix64(min_times.view(np.uint64))
            pending = pending[np.isinf(min_times).any(axis=1)]
            horizons[pending] *= 2
    return signatures


class _Processes(NamedTuple):
    """Poisson processes at their current arrival, each superposing ``span`` levels of a shingle above level ``low``."""

    element: np.ndarray
    low: np.ndarray
    span: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _draw_waiting_times(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw inter-arrival times for unit-rate Poisson processes and return them with the updated RNG states."""
    state = splitmix64(state)
    return -np.log(((state >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53), state


def _compute_first_arrival_times(
    bags: Bags, horizons: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the first arrival time for each bag and component, or infinity if it is beyond the bag's horizon."""
    parent_indices = get_parent_indices(np.diff(bags.offsets))
    min_times = np.full(len(horizons) * num_hashes, np.inf)
    element, time, state = _find_active_leaf_levels(bags, horizons[parent_indices])
    bag_ids = parent_indices[element]
    while len(bag_ids):
        component = (splitmix64(~state) >> np.uint64(32)).view(
            np.int64
        ) * num_hashes >> 32
        np.minimum.at(min_times, bag_ids * num_hashes + component, time)
        wait, state = _draw_waiting_times(state)
        time += wait
        active = np.flatnonzero(time < horizons[bag_ids])
        bag_ids = bag_ids[active]
        time = time[active]
        state = state[active]
    return min_times.reshape(-1, num_hashes)


def _find_active_leaf_levels(bags: Bags, horizon: np.ndarray) -> list[np.ndarray]:
    """Return the shingle index, first arrival time and RNG state of each level with an arrival before the horizon.

    Levels form binary trees over (0, 1], (1, 2], (2, 4], (4, 8] and so on. A node is the superposition of the processes
    below it and is split only if it has an arrival before its shingle's horizon, so cost is logarithmic in the count.
    """

    def init_processes(
        element: np.ndarray, low: np.ndarray, span: np.ndarray, time: np.ndarray | float
    ) -> _Processes:
        wait, state = _draw_waiting_times(
            bags.shingles[element] ^ splitmix64(2 * low + span)
        )
        return _Processes(element, low, span, time + wait / span, state)

    num_trees = 1 + np.frexp(bags.counts - 1)[1]
    low = (1 << concat_ranges(0, num_trees)) >> 1
    nodes = init_processes(get_parent_indices(num_trees), low, np.maximum(low, 1), 0.0)
    leaves = []
    while len(nodes.element):
        active = (nodes.time < horizon[nodes.element]) & (
            nodes.low < bags.counts[nodes.element]
        )
        leaf_indices = np.flatnonzero(active & (nodes.span == 1))
        inner = nodes.where(active & (nodes.span > 1))
        leaves.append(
            (
                nodes.element[leaf_indices],
                nodes.time[leaf_indices],
                nodes.state[leaf_indices],
            )
        )

        # Assign each inner node's arrival to a random child. Its sibling starts a new process from that time.
        half = inner.span // 2
        random_bits = splitmix64(~inner.state)
        is_upper = (random_bits >> np.uint64(63)).view(np.int64)
        children = inner._replace(
            low=inner.low + is_upper * half, span=half, state=random_bits
        )
        siblings = init_processes(
            inner.element, inner.low + (1 - is_upper) * half, half, inner.time
        )
        nodes = _Processes(*map(np.concatenate, zip(children, siblings, strict=True)))
    return [np.concatenate(column) for column in zip(*leaves, strict=True)]


def weighted_jaccard(bags: Bags) -> np.ndarray:
    """Compute the pairwise similarity matrix sum(min(counts)) / sum(max(counts)) for all bags in one tile.

    Tokens that occur in the same set of texts are merged into one weighted column, so a shared passage costs no more
    than a single shingle.
    """
    sizes, tokens = bags.sizes, bags.tokens
    order = np.argsort(tokens)
    bag_ids = get_parent_indices(sizes)[order]
    offsets = np.append(find_run_starts(tokens[order]), len(tokens))
    doc_freqs = np.diff(offsets)
    shared = np.flatnonzero(doc_freqs > 1)
    _, first_indices, weights = np.unique(
        sum_lists(splitmix64(bag_ids), offsets)[shared],
        return_index=True,
        return_counts=True,
    )

    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(first_indices), _COLUMNS_PER_BATCH):
        columns = shared[first_indices[start : start + _COLUMNS_PER_BATCH]]
        incidence = np.zeros((len(sizes), len(columns)))
        incidence[
            bag_ids[concat_ranges(offsets[columns], doc_freqs[columns])],
            get_parent_indices(doc_freqs[columns]),
        ] = 1
        overlap += (
            incidence * weights[start : start + _COLUMNS_PER_BATCH]
        ) @ incidence.T
    np.fill_diagonal(overlap, sizes)
    for row, size in zip(overlap, sizes, strict=True):
        row /= size + sizes - row
    return overlap

"""Compute a bin packing plan from a histogram of piece lengths using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981), with Gilmore-Gomory column generation to find the
configurations. Identical sequences are run-length encoded, so time and memory depend on the sequence capacity rather
than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops at this relative optimality gap, or after this many pricing iterations.
_GAP, _MAX_PRICINGS = 2e-4, 200
_EPSILON = 1e-7

# (length, piece count) pairs in descending order of length.
LengthCountQueue = deque[tuple[int, int]]


class Slot(NamedTuple):
    """Placement of the pieces of one length whose rank is in the range [``first_rank``, ``end_rank``).

    Consecutive sequences each hold ``per_sequence`` of these pieces, stored contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_piece_ratio: float,
) -> list[Slot]:
    """Assign slots to all pieces, rounding lengths above ``small_piece_ratio`` of capacity to ``num_groups`` sizes."""
    layout = _PackingLayout(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_piece_ratio * capacity < length < capacity
    }
    queues = group_linearly(large_counts, num_groups)
    demand = [sum(count for _, count in queue) for queue in queues.values()]
    for sizes, num_sequences in optimise_configurations(list(queues), demand, capacity):
        layout.substitute([queues[size] for size in sizes], num_sequences)
    for length in sorted(histogram, reverse=True):
        layout.best_fit(length, histogram[length] - layout.placed[length])
    return layout.slots


def group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, LengthCountQueue]:
    """Split the pieces, longest first, into equal-sized groups keyed by each group's maximum length."""
    group_size = -(-sum(histogram.values()) // num_groups)
    queues, remaining = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining:
                queue = queues.setdefault(length, deque())
                remaining = group_size
            num_assigned = min(count, remaining)
            queue.append((length, num_assigned))
            count = count - num_assigned
            remaining = remaining - num_assigned
    return queues


def optimise_configurations(
    sizes: list[int], demand: list[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the configuration LP and yield each configuration's piece sizes with its sequence count, rounded down."""
    if not sizes:
        return
    sizes, total_demand = np.array(sizes), sum(demand)
    # Perturb each demand slightly, because equal demands would make most pivots degenerate.
    normalized_demand = (
        np.array(demand)
        / total_demand
        * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ normalized_demand
    lower_bound = normalized_demand @ sizes / capacity

    for _ in range(_MAX_PRICINGS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / (candidates @ dual_prices).max()
        )
        if solution.sum() <= lower_bound * (1 + _GAP):
            break
        for candidate in candidates[np.argsort(-candidates @ dual_prices)]:
            gain = candidate @ dual_prices - 1
            nonzero_indices = np.flatnonzero(candidate)
            if gain < _EPSILON:
                continue
            direction = basis_inverse[:, nonzero_indices] @ candidate[nonzero_indices]
            ratios = np.where(
                direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
            )
            leaving = ratios.argmin()
            update_mask = np.abs(direction) > _EPSILON**2
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse[update_mask] -= np.outer(direction[update_mask], pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            dual_prices -= gain * pivot_row
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                candidate,
                pivot_row,
                ratios[leaving],
            )

    for counts, fraction in zip(basis, solution, strict=True):
        if num_sequences := int(fraction * total_demand + 1e-3):
            yield np.repeat(sizes, counts).tolist(), num_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the piece counts of the highest-value configuration containing it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[np.maximum(residuals, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    counts = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[remaining] >= 0)):
        added_items = last_item[remaining[active_rows]]
        counts[active_rows, added_items] += 1
        remaining[active_rows] -= sizes[added_items]
    return counts


class _PackingLayout:
    """Tracks the open sequences, as runs sorted by remaining capacity, and the slots allocated in them."""

    def __init__(self, capacity: int) -> None:
        self.slots: list[Slot] = []
        self.placed: Counter[int] = Counter()
        self._capacity, self._opened = capacity, 0
        self._runs: list[_SequenceRun] = []

    def substitute(self, queues: list[LengthCountQueue], num_sequences: int) -> None:
        """Open sequences for one configuration, substituting actual pieces for the rounded sizes."""
        runs = [self._open(num_sequences)]
        for queue in queues:
            pending_runs, runs = deque(runs), []
            while pending_runs and queue:
                run, (length, count) = pending_runs.popleft(), queue.popleft()
                filled, *unfilled = self._put(run, length, min(run.size, count), 1)
                runs.append(filled)
                pending_runs.extendleft(unfilled)
                if count > filled.size:
                    queue.appendleft((length, count - filled.size))
            runs.extend(pending_runs)
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` pieces in the fullest sequence that can still hold it."""
        while count:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.size, count // per_sequence)
            for sub_run in self._put(run, length, num_sequences, per_sequence):
                insort(self._runs, sub_run)
            count -= num_sequences * per_sequence

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Add pieces to the first ``num_sequences`` sequences of a run. Return that sub-run, then any remainder."""
        first_rank = self.placed[length]
        offset = self._capacity - run.room
        self.placed[length] += num_sequences * per_sequence
        self.slots.append(
            Slot(
                length, first_rank, self.placed[length], run.first, per_sequence, offset
            )
        )
        filled = _SequenceRun(
            run.room - per_sequence * length, run.first, num_sequences
        )
        remainder = _SequenceRun(
            run.room, run.first + num_sequences, run.size - num_sequences
        )
        return [filled, remainder] if remainder.size else [filled]

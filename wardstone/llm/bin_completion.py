"""Bin completion (Korf, 2002): branch-and-bound bin packing for a bounded group of lengths.

Each search level completes the bin containing the largest remaining item, trying only undominated
completions, fullest first. A branch is pruned once its waste rules out a packing with fewer bins
than the incumbent, which is initialized to the best-fit-decreasing solution.

Sets of sizes are stored as integer bitsets, where bit ``s`` represents size ``s``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[Sequence[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bitset = 0
    for size in sorted(sizes, reverse=True):
        if candidates := residual_bitset >> size:
            residual = size + _lowest_set_bit(candidates)
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_residual[residual - size].append(best_bin)
        residual_bitset |= 1 << (residual - size)
    return bins


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items with sizes from 1 to ``capacity`` into as few bins as the search can find.

    The result is optimal if the search finishes within ``max_steps``. Otherwise the current branch
    is completed with best-fit decreasing, and the better of that and the incumbent is returned.
    """
    unpacked = _UnpackedItems(sizes, capacity, max_steps)
    total_size, incumbent = sum(sizes), best_fit_decreasing(sizes, capacity)
    lower_bound = -(-(total_size + unpacked.least_waste()) // capacity)
    stack, path, waste = [], [], 0

    def get_waste_budget() -> int:
        return (len(incumbent) - 1) * capacity - total_size - waste

    try:
        while len(incumbent) > lower_bound:
            if unpacked.sizes and unpacked.least_waste() <= get_waste_budget():
                stack.append(unpacked.fillings(get_waste_budget()))
            elif not unpacked.sizes and len(path) < len(incumbent):
                incumbent = list(path)
            completion = None
            while stack and completion is None:
                if len(path) == len(stack):
                    waste -= capacity - sum(path.pop())
                if (completion := next(stack[-1], None)) is None:
                    stack.pop()
            if completion is None:
                break
            path.append(completion)
            waste += capacity - sum(completion)
    except _StepLimitExceeded:
        packed = [size for completion in path for size in completion]
        remaining_counts = _histogram(sizes, capacity) - _histogram(packed, capacity)
        fallback_bins = best_fit_decreasing(
            np.repeat(np.arange(capacity + 1), remaining_counts).tolist(), capacity
        )
        return min(incumbent, path + fallback_bins, key=len)
    return incumbent


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step limit."""


class _UnpackedItems:
    """Items not yet assigned to a bin. A completion's items stay reserved while it is yielded."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.sizes = sum(1 << size for size in set(sizes))
        self._counts = _histogram(sizes, capacity)
        self._range = np.arange(capacity + 1)
        self._capacity = capacity
        self._steps = max_steps

    def least_waste(self) -> int:
        """Return a lower bound on the waste in bins holding an item over half the capacity."""
        half = (self._capacity + 1) // 2
        excess = (self._counts[::-1][:half] - self._counts[:half]) * self._range[:half]
        return int(excess.cumsum().max())

    def fillings(self, max_waste: int) -> Iterator[tuple[int, ...]]:
        """Yield undominated completions of the bin containing the largest item.

        Completions are ordered by waste, up to ``max_waste``, then by item count.
        """
        largest = self.sizes.bit_length() - 1
        self._take(largest)
        residual = self._capacity - largest
        available_total = int(
            self._counts[: residual + 1] @ self._range[: residual + 1]
        )
        target = min(residual, available_total)
        subset_sums = 0
        while target >= max(residual - max_waste, 0):
            max_items = target // _lowest_set_bit(self.sizes) if self.sizes else 0
            max_size = (self.sizes & ((2 << target) - 1) | 2).bit_length() - 1
            for count in range(-(-target // max_size), max_items + 1):
                # Most bins need only a few items; computing subset sums only pays off beyond that.
                if (
                    count > 3
                    and not (subset_sums := subset_sums or self._sums(residual))
                    >> target
                    & 1
                ):
                    break
                for subset in self._summing_to(target, count, largest):
                    if not self._dominated(subset, residual - target):
                        yield (largest, *subset)
            subset_sums = subset_sums or self._sums(residual)
            target = (subset_sums & ((1 << target) - 1)).bit_length() - 1
        self._give_back(largest)

    def _sums(self, max_sum: int) -> int:
        """Return a bitset of all subset sums up to ``max_sum``."""
        sums = 1
        for size in np.flatnonzero(self._counts[: max_sum + 1]).tolist():
            for _ in range(min(self._counts[size], max_sum // size)):
                sums |= (sums << size) & ((2 << max_sum) - 1)
        return sums

    def _summing_to(
        self, target: int, count: int, max_size: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``count`` items, each at most ``max_size``, that sum to ``target``.

        Both the combinations and the items within them are in descending order.
        """
        self._steps -= 1
        if self._steps < 0:
            raise _StepLimitExceeded
        if count == 0 or not self.sizes:
            if count == target == 0:
                yield ()
            return
        low = -(-target // count)
        high = min(max_size, target - (count - 1) * _lowest_set_bit(self.sizes))
        candidates = self.sizes & ((2 << high) - (1 << low)) if low <= high else 0
        while candidates:
            size = candidates.bit_length() - 1
            candidates ^= 1 << size
            if count == 2 and not self.sizes >> (target - size) & 1:
                continue
            # Take equal-sized items together so that duplicates don't increase recursion depth.
            for copies in range(
                min(int(self._counts[size]), count, target // size), 0, -1
            ):
                self._take(size, copies)
                for rest in self._summing_to(
                    target - copies * size, count - copies, size - 1
                ):
                    yield (size,) * copies + rest
                self._give_back(size, copies)

    def _dominated(self, items: Sequence[int], waste: int) -> bool:
        """Check whether an excluded item could be added, or swapped for items it dominates."""
        item_bitset, subset_sums = 1, 0
        for size in items:
            subset_sums |= (subset_sums | item_bitset ^ 1) << size
            item_bitset |= 1 << size
        return bool(
            self.sizes
            & (
                _dilate_bitset(subset_sums, waste + 1)
                | _dilate_bitset(item_bitset << 1, waste)
            )
        )

    def _take(self, size: int, copies: int = 1) -> None:
        self._counts[size] -= copies
        if not self._counts[size]:
            self.sizes ^= 1 << size

    def _give_back(self, size: int, copies: int = 1) -> None:
        self._counts[size] += copies
        self.sizes |= 1 << size


def _histogram(sizes: Sequence[int], capacity: int) -> np.ndarray:
    return np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)


def _lowest_set_bit(sizes: int) -> int:
    return (sizes & -sizes).bit_length() - 1


def _dilate_bitset(sizes: int, width: int) -> int:
    """Extend each set bit over the next ``width - 1`` higher bits. Return 0 if ``width`` is 0."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        sizes = sizes | sizes << shift
        current_width = current_width + shift
    return sizes if width else 0

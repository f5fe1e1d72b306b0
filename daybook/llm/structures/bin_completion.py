"""Bin completion (Korf, AAAI 2002): branch and bound over whole bins rather than single items."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

BinContents = tuple[int, ...]


class _StepLimitExceeded(Exception):
    pass


def pack_sizes(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    The result is never worse than best-fit decreasing, and is optimal if the search finishes within the step limit.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[BinContents]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return list(map(tuple, bins))


def waste_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the unavoidable waste in bins holding an item over half capacity, even if smaller items could be split."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carryover = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carryover += small_sizes.pop()
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return waste


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin containing the largest remaining item.

    Items of equal size are interchangeable, so they are stored as counts; ``_present`` is a bitset of remaining sizes.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._steps = max_steps
        self._total = sum(sizes)
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self._change(sizes, +1)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._least_waste = waste_lower_bound(sizes, capacity)
        self._closed: list[BinContents] = []
        self._wasted = 0

    def run(self) -> list[BinContents]:
        try:
            self._explore()
        except _StepLimitExceeded:
            self._offer()
        return self._incumbent

    def _explore(self) -> None:
        stack = [self._fillings()]
        while stack and self._allowance() >= self._least_waste:
            if completion := next(stack[-1], None):
                self._close(completion)
                stack.append(self._fillings())
            else:
                stack.pop()
                if stack:
                    self._reopen()

    def _allowance(self) -> int:
        """Return the waste budget: the most unused capacity a packing can have and still improve on the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total

    def _offer(self) -> None:
        """Complete the partial packing with best-fit decreasing, and update the incumbent if it uses fewer bins."""
        remaining_sizes = [
            size for size, count in enumerate(self._counts) for _ in range(count)
        ]
        packing = self._closed + best_fit_decreasing(remaining_sizes, self._capacity)
        if len(packing) < len(self._incumbent):
            self._incumbent = packing

    def _fillings(self) -> Iterator[BinContents]:
        """Yield the undominated completions of the largest item's bin within the waste budget, fullest first."""
        if not self._present:
            self._offer()
            return
        inexact_fits = []
        for free_space, completion in self._undominated(self._present.bit_length() - 1):
            if self._wasted > self._allowance():
                return
            if free_space == 0:
                yield completion
            else:
                inexact_fits.append((free_space, completion))
        for free_space, completion in sorted(
            inexact_fits, key=lambda candidate: candidate[0]
        ):
            if self._wasted + free_space <= self._allowance():
                yield completion

    def _undominated(self, largest: int) -> Iterator[tuple[int, BinContents]]:
        """Enumerate completions in decreasing item order. ``subset_sums`` is a bitset of the sums of added items."""
        stack = [((largest,), self._capacity - largest, 1, largest, True)]
        while stack:
            self._steps -= 1
            if self._steps < 0:
                raise _StepLimitExceeded
            completion, free_space, subset_sums, limit, is_new = stack.pop()
            size = self._largest_spare(min(free_space, limit), completion)
            if size:
                stack.append((completion, free_space, subset_sums, size - 1, False))
                stack.append(
                    (
                        (*completion, size),
                        free_space - size,
                        subset_sums | subset_sums << size,
                        size,
                        True,
                    )
                )
            elif (
                is_new
                and self._wasted + free_space <= self._allowance()
                and not self._is_dominated(completion, free_space, subset_sums)
            ):
                yield free_space, completion

    def _largest_spare(self, limit: int, completion: BinContents) -> int:
        """Return the largest size up to ``limit`` left after ``completion``, or 0. Only its last size can be exhausted."""
        if limit == completion[-1] and completion.count(limit) == self._counts[limit]:
            limit -= 1
        return ((self._present | 1) & ((2 << limit) - 1)).bit_length() - 1

    def _is_dominated(
        self, completion: BinContents, free_space: int, subset_sums: int
    ) -> bool:
        """Check whether an unused item could be added to the bin, or replace a subset whose total size is no larger."""
        available_sizes = self._present
        for size in set(completion):
            if completion.count(size) == self._counts[size]:
                available_sizes ^= 1 << size
        multi_item_sums = single_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        larger_sizes = subset_sums << 1 if free_space else 0
        span = 1
        while span < free_space:
            larger_sizes |= larger_sizes << min(span, free_space - span)
            span *= 2
        return bool(available_sizes & (multi_item_sums | larger_sizes))

    def _close(self, completion: BinContents) -> None:
        self._closed.append(completion)
        self._wasted += self._capacity - sum(completion)
        self._change(completion, -1)

    def _reopen(self) -> None:
        completion = self._closed.pop()
        self._wasted -= self._capacity - sum(completion)
        self._change(completion, +1)

    def _change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            was_present = self._counts[size] > 0
            self._counts[size] += delta
            if was_present != (self._counts[size] > 0):
                self._present ^= 1 << size

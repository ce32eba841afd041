"""Bin packing of one shard: best fit decreasing, improved by swaps between underfull bins."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import combinations

ItemSubset = tuple[int, ...]


def pack_bins(
    sizes: Iterable[int], capacity: int, max_passes: int = 32
) -> list[list[int]]:
    """Pack items of size 1 to ``capacity`` into bins, heuristically minimising the bin count."""
    return improve_packing(best_fit_decreasing(sizes, capacity), capacity, max_passes)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the bin with the least free space that can hold it."""
    bins, bins_by_free_space = [], _Shelf()
    for size in sorted(sizes, reverse=True):
        if (free_space := bins_by_free_space.at_least(size)) is None:
            bin_idx, free_space = len(bins), capacity
            bins.append([])
        else:
            bin_idx = bins_by_free_space.newest(free_space)
            bins_by_free_space.remove(free_space, bin_idx)
        bins[bin_idx].append(size)
        bins_by_free_space.add(free_space - size, bin_idx)
    return bins


def improve_packing(
    bins: list[list[int]], capacity: int, max_passes: int
) -> list[list[int]]:
    """Use local search to shift load from emptier to fuller bins, dropping any that become empty.

    Every swap increases the sum of squared bin loads. The search stops when no improving swap
    remains, when the bin count reaches its lower bound, or after ``max_passes`` passes.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    for _ in range(max_passes):
        if len(bins) == min_bins or not _run_swap_pass(bins, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(bins: list[list[int]], capacity: int) -> bool:
    """Swap items between underfull bins in place, fullest first. Return whether any moved."""
    underfull = sorted(
        (items for items in bins if sum(items) < capacity), key=sum, reverse=True
    )
    candidates, swapped = _Shelf(), False

    def update_candidates(operation, bin_idx: int) -> None:
        for subset in _enumerate_subsets(underfull[bin_idx]):
            operation(sum(subset), (bin_idx, subset))

    for bin_idx in range(len(underfull)):
        update_candidates(candidates.add, bin_idx)
    for bin_idx, receiver in enumerate(underfull):
        update_candidates(candidates.remove, bin_idx)
        while receiver and (
            swap := _find_best_swap(receiver, capacity - sum(receiver), candidates)
        ):
            outgoing, (donor_idx, incoming) = swap
            if sum(receiver) + sum(incoming) - sum(outgoing) <= sum(
                underfull[donor_idx]
            ):
                break
            update_candidates(candidates.remove, donor_idx)
            _move_items(incoming, underfull[donor_idx], receiver)
            _move_items(outgoing, receiver, underfull[donor_idx])
            update_candidates(candidates.add, donor_idx)
            swapped = True
    return swapped


def _enumerate_subsets(items: list[int]) -> list[ItemSubset]:
    """Return all distinct combinations of one or two items."""
    counts = Counter(items)
    same_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*zip(counts), *combinations(counts, 2), *same_size_pairs]


def _find_best_swap(
    items: list[int], free_space: int, candidates: "_Shelf"
) -> tuple | None:
    """Return the outgoing subset (possibly empty) and candidate that best fill the bin, or None."""
    best_swap, best_gain = None, 0
    for outgoing in [(), *_enumerate_subsets(items)]:
        size = candidates.at_most(sum(outgoing) + free_space) or 0
        if size - sum(outgoing) > best_gain:
            best_swap = (outgoing, candidates.newest(size))
            best_gain = size - sum(outgoing)
        if best_gain == free_space:
            break
    return best_swap


def _move_items(subset: ItemSubset, source: list[int], target: list[int]) -> None:
    for size in subset:
        source.remove(size)
        target.append(size)


class _Shelf:
    """Sorted multimap from size to entries, with floor and ceiling key lookups."""

    def __init__(self):
        self._sizes: list[int] = []
        self._entries: dict[int, dict] = {}

    def add(self, size: int, entry: Hashable) -> None:
        if size not in self._entries:
            insort(self._sizes, size)
        self._entries.setdefault(size, {})[entry] = None

    def remove(self, size: int, entry: Hashable) -> None:
        del self._entries[size][entry]
        if not self._entries[size]:
            del self._entries[size], self._sizes[bisect_left(self._sizes, size)]

    def newest(self, size: int) -> Hashable:
        return next(reversed(self._entries[size]))

    def at_least(self, size: int) -> int | None:
        idx = bisect_left(self._sizes, size)
        return self._sizes[idx] if idx < len(self._sizes) else None

    def at_most(self, size: int) -> int | None:
        idx = bisect_right(self._sizes, size)
        return self._sizes[idx - 1] if idx else None

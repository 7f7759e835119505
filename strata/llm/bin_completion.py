"""Pack items into as few bins as possible, given only how many items there are of each size.

A branch-and-bound search over fillings: the bin around the largest item left is completed with a
filling that no other dominates, and the same filling is repeated while its sizes last. A branch ends
where the waste it has made already, or cannot avoid any more, rules out fewer bins than the best
packing known. Those packings come from best fit, which completes branches on the way.

The work depends on the number of different sizes, at most the capacity, never on the number of
items: a billion items cost as much as a thousand.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np

#: The sizes in a bin and how often each occurs: ((size, times), ...).
Filling = tuple[tuple[int, int], ...]
#: Fillings and the number of bins that hold each.
Packing = list[tuple[Filling, int]]
#: Best fit is tried at every node with few sizes left, else at one node in so many.
_FEW_SIZES, _BEST_FIT_EVERY = 40, 50


def pack_sizes(counts: np.ndarray, branches: int = 4, nodes: int = 5000) -> Packing:
    """The packing of fewest bins found; ``counts[s]`` items have size ``s``, the last is the capacity.

    Size 0 must not occur. The search ends as soon as a packing meets the lower bound, which is then
    proven best, or after ``nodes`` nodes; each tries ``branches`` fillings of least waste.
    """
    counts = np.asarray(counts, dtype=np.int64)
    capacity = len(counts) - 1
    volume = int(counts @ np.arange(capacity + 1))
    best = best_fit(counts)
    fewest, target = _bins(best), fewest_bins(counts)

    def choices(left: np.ndarray, waste: int) -> Iterator[tuple[Filling, int]]:
        return _choices(left, branches, (fewest - 1) * capacity - volume - waste)

    #: the open nodes: fillings to try, what is left to pack, the bins filled so far and their waste
    path: list[tuple[Iterator, np.ndarray, Packing, int, int]] = [(choices(counts, 0), counts, [], 0, 0)]
    while path and fewest > target and nodes:
        untried, left, done, used, waste = path[-1]
        choice = next(untried, None)
        if choice is None:
            path.pop()
            continue
        nodes -= 1
        filling, times = choice
        left, done, used = left.copy(), [*done, choice], used + times
        for size, n in filling:
            left[size] -= n * times
        waste += times * (capacity - sum(size * n for size, n in filling))
        if nodes % _BEST_FIT_EVERY == 0 or np.count_nonzero(left) < _FEW_SIZES:
            rest = best_fit(left)
            if used + _bins(rest) < fewest:
                best, fewest = done + rest, used + _bins(rest)
        if left.any() and used + fewest_bins(left) < fewest:
            path.append((choices(left, waste), left, done, used, waste))
    return best


def _bins(packing: Packing) -> int:
    return sum(n for _, n in packing)


def fewest_bins(counts: np.ndarray) -> int:
    """A number of bins that no packing can go below, whatever it does.

    Items over half the capacity need a bin each. For every limit up to half the capacity, items of
    at least the limit fit beside those only that leave so much room; what exceeds that room is waste
    that no filling avoids.
    """
    capacity = len(counts) - 1
    half = capacity // 2
    n, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limit = np.arange(half + 1)
    room = (n[capacity - limit] - n[half]) * capacity - (volume[capacity - limit] - volume[half])
    small = volume[half] - volume[np.maximum(limit - 1, 0)]
    return int(n[-1] - n[half] + np.max(np.maximum(0, -((room - small) // capacity))))


def best_fit(counts: np.ndarray) -> Packing:
    """Best-fit decreasing: each item goes where it leaves least room; equal bins are filled at once."""
    capacity = len(counts) - 1
    rooms: list[int] = []  # the different rooms left, ascending
    bins: dict[int, Packing] = {}
    for size in np.flatnonzero(counts)[::-1].tolist():
        items = int(counts[size])
        while items:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                filling, n = bins[room].pop()
            else:
                room, filling, n = capacity, (), items
            each = min(room // size, items)
            used = min(n, items // each)
            if filling and used < n:
                bins[room].append((filling, n - used))
            elif filling and not bins[room]:
                del bins[room], rooms[at]
            items -= each * used
            room -= each * size
            if room not in bins:
                bins[room] = []
                insort(rooms, room)
            bins[room].append(((*filling, (size, each)), used))
    return [entry for entries in bins.values() for entry in entries]


def _choices(counts: np.ndarray, branches: int, spare: int) -> Iterator[tuple[Filling, int]]:
    """Fillings around the largest item, each for as many bins as its sizes last, then for one.

    None wastes more than ``spare``.
    """
    largest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[largest] -= 1
    found = _completions(left, len(counts) - 1 - largest, spare)
    fillings = [(largest, *items) for items in islice(found, branches)]
    grouped = [tuple((s, items.count(s)) for s in sorted(set(items), reverse=True)) for items in fillings]
    capacity = len(counts) - 1
    lasting = []
    for filling in grouped:
        wasted = capacity - sum(s * n for s, n in filling)
        lasts = [int(counts[s]) // n for s, n in filling]
        lasting.append(min([*lasts, spare // wasted] if wasted else lasts))
    yield from zip(grouped, lasting)
    yield from ((filling, 1) for filling, n in zip(grouped, lasting) if n > 1)


def _completions(counts: np.ndarray, room: int, spare: int) -> Iterator[tuple[int, ...]]:
    """Items that fill ``room`` up to ``spare`` and that no others dominate, least waste first.

    Larger items come first: small ones are worth keeping, as they fit anywhere.

    Sets of sums are kept as the bits of an integer: ``reach[i]`` has the sums that the ``i``
    smallest sizes can make, so the search for a sum never runs into a dead end.
    """
    if room and counts[room]:  # one item that fills all dominates everything else
        yield (room,)
        return
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    within = (1 << (room + 1)) - 1
    reach, have = [1], 0
    for size in sizes:
        sums, n, step = reach[-1], min(int(counts[size]), room // size), 1
        while n:
            step = min(step, n)
            sums |= sums << (size * step) & within
            n, step = n - step, step * 2
        reach.append(sums)
        have |= 1 << size

    def exactly(total: int, i: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        while i and sizes[i - 1] > total:
            i -= 1
        for k in range(i, 0, -1):
            if not reach[k] >> total & 1:
                return
            size = sizes[k - 1]
            for n in range(min(int(counts[size]), total // size), 0, -1):
                if reach[k - 1] >> (total - n * size) & 1:
                    for rest in exactly(total - n * size, k - 1):
                        yield (size,) * n + rest

    def dominated(items: tuple[int, ...], waste: int) -> bool:
        """Whether an item that is left could replace a smaller one of these and fill more."""
        unused = have
        for size in set(items):
            if items.count(size) == counts[size]:
                unused &= ~(1 << size)
        return any(unused >> (size + 1) & ((1 << waste) - 1) for size in set(items))

    for total in range(room, max(room - spare, 0) - 1, -1):
        if reach[-1] >> total & 1:
            tried = islice(exactly(total, len(sizes)), 20)
            yield from (items for items in tried if not dominated(items, room - total))

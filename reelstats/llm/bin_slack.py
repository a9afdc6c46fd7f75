"""Minimum-bin-slack packing of a histogram of lengths: the plan's size depends on the capacity, not the data."""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple


class Placement(NamedTuple):
    """Tails ``first``..``last`` (exclusive) of one length go, one each, to consecutive sequences."""

    tail: int  # length of the documents' tails that are placed
    first: int
    last: int
    start: int  # of the piece within the tail
    length: int
    sequence: int  # of tail ``first``; the next tail goes to the next sequence
    offset: int


def fullest_subset(available: dict[int, int], room: int) -> dict[int, int]:
    """Lengths and how many of each: the subset of ``available`` whose sum comes closest to ``room``.

    Bit i of ``sums`` says that i can be reached; one bitset is kept for each
    length, longest first, so that the chosen counts can be traced back.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in available if x <= room), reverse=True):
        steps.append((length, sums))
        for _ in range(min(available[length], room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            sums = grown
        if sums >> room & 1:
            break
    best, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> best & 1:
            best, n = best - length, n + 1
        if n:
            chosen[length] = n
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Placements of all tails, and the number of sequences they fill.

    Each step seeds a window with the longest tail left, adds the subset that
    fills it best, closes a gap that remains with the beginning of one more
    tail, and repeats that window as often as the lengths allow. Only the last
    window can stay short.
    """
    lots: dict[int, deque] = defaultdict(deque)  # length -> [tail, first, last, start]
    count = {length: n for length, n in histogram.items() if length and n}
    for length, n in count.items():
        lots[length].append([length, 0, n, 0])
    placements: list[Placement] = []
    sequence = 0

    def take(length: int, times: int, used: int, offset: int) -> None:
        to, rest = sequence, length - used
        while times:
            lot = lots[length][0]
            n = min(times, lot[2] - lot[1])
            placements.append(Placement(lot[0], lot[1], lot[1] + n, lot[3], used, to, offset))
            if rest:
                lots[rest].append([lot[0], lot[1], lot[1] + n, lot[3] + used])
                count[rest] = count.get(rest, 0) + n
            lot[1] += n
            if lot[1] == lot[2]:
                lots[length].popleft()
            to, times, count[length] = to + n, times - n, count[length] - n
        if not count[length]:
            del count[length]

    while count:
        seed = max(count)
        left = dict(count)
        left[seed] -= 1
        window = fullest_subset({x: n for x, n in left.items() if n}, capacity - seed)
        window[seed] = window.get(seed, 0) + 1
        gap = capacity - sum(x * n for x, n in window.items())
        longer = [x for x, n in count.items() if x > gap and n > window.get(x, 0)] if gap else []
        cut = max(longer, default=0)
        need = {**window, cut: window.get(cut, 0) + 1} if cut else window
        times = min(count[x] // n for x, n in need.items())
        offset = 0
        for length, n in window.items():
            for _ in range(n):
                take(length, times, length, offset)
                offset += length
        if cut:
            take(cut, times, gap, offset)
        sequence += times
    return placements, sequence

"""Cutting stock by column generation: which lengths share a bin, and how often.

The linear program covers a histogram of lengths with patterns, using as few bins as possible.
It starts with one pattern per length; then a knapsack dynamic program over the current dual
prices finds the pattern that would help most, until none does.  The program's size depends on
the number of distinct lengths, not on how many items there are.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-7
#: The program stops when its bins are proven to be within this share of the fewest possible.
GAP = 0.001


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack with repetition: the most valuable multiset of lengths that fits."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    order = np.argsort(lengths)
    sizes, worth = lengths[order], prices[order]
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        n = np.searchsorted(sizes, room, side="right")
        if n:
            total = value[room - sizes[:n]] + worth[:n]
            best = int(total.argmax())
            if total[best] > value[room] + 1e-12:
                value[room], choice[room] = total[best], order[best]
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
    return value[capacity], pattern


def relaxed_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often the linear program uses each, by revised simplex."""
    m = len(lengths)
    basis = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1.0 / np.diag(basis))
    # Slightly uneven demands keep the simplex from standing still where several columns tie.
    demand = demand + np.random.default_rng(0).uniform(0, 0.01, m)
    cost, level = np.ones(m), inverse @ demand
    best, since = np.inf, 0
    while since < 10 * m:
        prices = cost @ inverse
        low = int(prices.argmin())
        if prices[low] < -TOLERANCE:  # cheaper to cut one piece of this length too many
            column, entering = np.zeros(m), 0.0
            column[low] = -1
        else:
            value, pattern = best_pattern(lengths, prices, capacity)
            if value <= 1 + max(GAP, 0.5 / max(cost @ level, 1)):  # total / value is a lower bound
                break
            column, entering = pattern.astype(float), 1.0
        change = inverse @ column
        ratio = np.where(change > TOLERANCE, level / np.where(change > TOLERANCE, change, 1), np.inf)
        leaving = int(ratio.argmin())
        if not np.isfinite(ratio[leaving]):
            break
        basis[:, leaving], cost[leaving] = column, entering
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
        level = np.maximum(inverse @ demand, 0)
        total = cost @ level
        best, since = (total, 0) if total < best * (1 - GAP / 10) else (best, since + 1)
    real = cost > 0
    return basis[:, real].astype(np.int64), level[real]


def plan(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins for every item of a histogram: (number of bins, {length: items in each}).

    The program's solution is rounded down; what is left, at most a few items per pattern, goes
    first-fit into bins of its own, longest first.
    """
    lengths, demand = np.asarray(lengths, np.int64), np.asarray(demand, np.int64)
    if not len(lengths):
        return []
    patterns, level = relaxed_patterns(lengths, demand.astype(float), capacity)
    uses = np.floor(level + TOLERANCE).astype(np.int64)
    left, bins = demand.copy(), []
    for pattern, n in zip(patterns.T, uses):
        n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
        if n > 0:
            left -= n * pattern
            bins.append((int(n), {int(lengths[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}))
    open_bins: list[tuple[int, dict[int, int]]] = []
    for i in np.argsort(-lengths):
        size = int(lengths[i])
        for _ in range(left[i]):
            at = next((k for k, (room, _) in enumerate(open_bins) if room >= size), None)
            if at is None:
                open_bins.append((capacity, {}))
                at = len(open_bins) - 1
            room, items = open_bins[at]
            items[size] = items.get(size, 0) + 1
            open_bins[at] = room - size, items
    return bins + [(1, items) for _, items in open_bins]

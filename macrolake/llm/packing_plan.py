"""How to pack token runs into as few sequences as possible, from the histogram of their lengths alone.

A configuration is a set of lengths that fits one sequence. The linear program
that covers all runs with the fewest configurations is solved by multiplicative
weights: lengths that are covered already lose their price, and a knapsack over
the prices finds the configurations worth adding. Shares of configurations are
then rounded to whole sequences, and the runs left over go where they fit best.
The work depends on the sequence size only, not on the number of runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 120
# Configurations added in one round, those of the lengths covered least.
ROUND_CONFIGURATIONS = 32
# Share of the best configuration's worth that another must reach to be added.
GOOD = 0.97
# How fast the price of a length falls with its coverage, and how much of it one round may cover.
RATE, STEP = 8.0, 0.05


@dataclass
class Group:
    """``count`` equal sequences: how many runs of each length each of them holds, and the space left."""

    count: int
    runs: dict[int, int]
    free: int


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every space up to ``capacity``: the greatest worth it can hold, and the number of a length to put in first.

    ``lengths`` ascend. The number is -1 where nothing fits. Of equal choices the longest wins.
    """
    worth, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    down, gain = lengths[::-1], prices[::-1]
    skipped = len(lengths) - np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        skip = skipped[space]
        values = worth[space - down[skip:]] + gain[skip:]
        best = values.argmax()
        worth[space], first[space] = values[best], len(lengths) - 1 - skip - best
    return worth, first


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, float], float]]:
    """A fractional cover of all runs: configurations (number of a length -> runs) and their share of sequences."""
    covered = np.zeros(len(lengths))
    found: dict[tuple, float] = {}
    for _ in range(ROUNDS):
        prices = lengths * np.exp(-RATE * (covered - covered.min()))
        worth, first = knapsack(lengths, prices, capacity)
        good = np.flatnonzero(prices + worth[capacity - lengths] >= GOOD * worth[capacity])
        chosen = good[np.argsort(covered[good], kind="stable")[:ROUND_CONFIGURATIONS]]
        use, added = np.zeros(len(lengths)), []
        for start in chosen:
            runs, space = {int(start): 1}, capacity - int(lengths[start])
            while first[space] >= 0:
                item = int(first[space])
                runs[item] = runs.get(item, 0) + 1
                space -= int(lengths[item])
            times = min(counts[item] / n for item, n in runs.items())
            added.append((runs, times))
            for item, n in runs.items():
                use[item] += times * n / counts[item]
        scale = STEP / use.max()
        covered += use * scale
        for runs, times in added:
            key = tuple(sorted(runs.items()))
            found[key] = found.get(key, 0.0) + times * scale
    least = covered.min()
    return [(dict(key), times / least) for key, times in found.items()] if least > 0 else []


def rounded(solution: list[tuple[dict[int, float], float]], lengths: np.ndarray, left: np.ndarray,
            capacity: int) -> list[Group]:
    """Whole sequences for the shares of ``solution``; takes their runs out of ``left``."""
    groups, total = [], 0.0
    for runs, times in sorted(solution, key=lambda s: -s[1]):
        count = int(total + times) - int(total)
        total += times
        count = min([count] + [int(left[item]) // n for item, n in runs.items()])
        if count:
            for item, n in runs.items():
                left[item] -= count * n
            held = {int(lengths[item]): n for item, n in runs.items()}
            groups.append(Group(count, held, capacity - sum(size * n for size, n in held.items())))
    return groups


def best_fit(groups: list[Group], lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[Group]:
    """Place the runs in ``left``, longest first, into the fullest sequences that take them, or new ones."""
    spaces: dict[int, list[Group]] = {}

    def put(group: Group) -> None:
        spaces.setdefault(group.free, []).append(group)

    for group in groups:
        put(group)
    for size, rest in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        while rest:
            free = min((space for space, held in spaces.items() if space >= size and held), default=None)
            group = spaces[free].pop() if free is not None else Group(-(-rest // (capacity // size)), {}, capacity)
            each = min(group.free // size, max(1, rest // group.count))
            used = min(group.count, rest // each)
            if used < group.count:
                put(Group(group.count - used, group.runs, group.free))
            put(Group(used, {**group.runs, size: group.runs.get(size, 0) + each}, group.free - each * size))
            rest -= used * each
    return [group for held in spaces.values() for group in held if group.runs]


def plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Group]:
    """Groups of equal sequences that hold ``counts`` runs of each of the ascending ``lengths``."""
    if not len(lengths):
        return []
    left = counts.copy()
    planned = best_fit(rounded(configurations(lengths, counts, capacity), lengths, left, capacity),
                       lengths, left, capacity)
    plain = best_fit([], lengths, counts, capacity)
    return min(planned, plain, key=lambda groups: sum(group.count for group in groups))

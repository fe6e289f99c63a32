"""BagMinHash signatures: equal components of two texts estimate the weighted Jaccard similarity of their shingles.

Every shingle owns Poisson processes on the half-plane of time and weight, drawn from its hash. The weight axis is cut
into intervals that double in length, so a shingle that occurs w times needs about log2(w) processes, not w: those of
the intervals below w, and the one that holds w with its points above w left out. Each point belongs to one component
at random, and the earliest point of all shingles is the component's value. Two bags share that point with the
probability of their weighted overlap. Points later than what every component needs are never drawn.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
BASE = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of five lower-cased words, with repeats; a shorter text is one run, an empty one none."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * BASE + hashes[k : k + len(out)]
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from random bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def signatures(bags: list[np.ndarray], components: int, reach: float = 6.0) -> np.ndarray:
    """One row of `components` values for each bag of hashes; zeros for an empty bag."""
    out = np.zeros((len(bags), components), np.uint64)
    counted = [np.unique(b, return_counts=True) for b in bags]
    bag = np.repeat(np.arange(len(bags)), [len(h) for h, _ in counted])
    if not len(bag):
        return out
    element = np.concatenate([h for h, _ in counted])
    weight = np.concatenate([c for _, c in counted])
    total = np.array([len(b) for b in bags])
    # By then each component of the bag has had a point, but for one bag in exp(reach) at most.
    until = (np.log(components) + reach) / np.maximum(total, 1)
    levels = np.ceil(np.log2(weight)).astype(int) + 1
    process = np.repeat(np.arange(len(element)), levels)
    level = np.arange(len(process)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    length = np.maximum(low, 1.0)
    state = mixed(element[process] + level.astype(np.uint64) * BASE)
    time = np.zeros(len(process))
    points = []
    while len(process):
        state = mixed(state + BASE)
        time = time - np.log(uniform(state)) / (components * length)
        due = time < until[bag[process]]
        process, low, length, state, time = process[due], low[due], length[due], state[due], time[due]
        place = mixed(state ^ BASE)
        inside = low + length * uniform(place) <= weight[process]
        component = (mixed(place + BASE) % np.uint64(components)).astype(np.int64)
        points.append((bag[process][inside] * components + component[inside], time[inside], state[inside]))
    at, when, value = (np.concatenate(p) for p in zip(*points, strict=True))
    earliest = np.full(out.size, np.inf)
    np.minimum.at(earliest, at, when)
    won = when == earliest[at]
    out.ravel()[at[won]] = value[won]
    open_rows = np.flatnonzero((earliest.reshape(out.shape) == np.inf).any(1) & (total > 0))
    if len(open_rows):
        out[open_rows] = signatures([bags[i] for i in open_rows], components, reach * 3)
    return out


def overlap(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the shingles of two texts; 1 for two empty ones."""
    (x, n), (y, m) = (np.unique(shingles(t), return_counts=True) for t in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    union = n.sum() + m.sum() - shared
    return float(shared / union) if union else 1.0

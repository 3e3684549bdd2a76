"""Plain-Python versions of the clustering algorithms, used as test oracles.

They follow the definitions directly, with lists and loops, and share no
code with the library.  Distances sum squared differences left to right and
take the square root last, as the definitions require.
"""

from __future__ import annotations

import math


def dist(a, b) -> float:
    s = 0.0
    for x, y in zip(a, b):
        s += (x - y) * (x - y)
    return math.sqrt(s)


def farthest_first(pts: list, k: int) -> list[int]:
    if not pts:
        return []
    picks = [0]
    while len(picks) < k:
        best, best_d = None, -1.0
        for i, p in enumerate(pts):
            d = min(dist(p, pts[j]) for j in picks)
            if d > best_d:
                best, best_d = i, d
        if best_d <= 0.0:
            break
        picks.append(best)
    return picks


def weights(pts: list, picks: list[int]) -> list[int]:
    w = [0] * len(picks)
    for p in pts:
        ds = [dist(p, pts[j]) for j in picks]
        w[ds.index(min(ds))] += 1
    return w


def _least(pts: list, nonzero: bool):
    vals = [dist(pts[i], pts[j]) for i in range(len(pts)) for j in range(i + 1, len(pts))]
    if nonzero:
        vals = [v for v in vals if v > 0]
    return min(vals) if vals else None


def greedy_cover(pts: list, w: list, k: int, z: float, alpha: float):
    m = k + int(z) + 1
    first = _least(pts[:m], False)
    r = 0.0 if first is None else first / 2
    initial, guesses = r, 0
    while True:
        guesses += 1
        covered = [False] * len(pts)
        left = sum(w)
        centers = []
        while len(centers) < k and left > 0:
            best, best_w = None, -1
            for i, x in enumerate(pts):
                bw = sum(w[j] for j, y in enumerate(pts)
                         if not covered[j] and dist(x, y) <= (1 + 2 * alpha) * r)
                if bw > best_w:
                    best, best_w = i, bw
            centers.append(best)
            for j, y in enumerate(pts):
                if not covered[j] and dist(pts[best], y) <= (3 + 4 * alpha) * r:
                    covered[j] = True
                    left -= w[j]
        if left <= z:
            return centers, initial, r, guesses
        if r == 0.0:
            distinct = []
            for p in pts:
                if p not in distinct:
                    distinct.append(p)
                if len(distinct) == m:
                    break
            r = _least(distinct, True) / 2
        else:
            r *= 2


def kth_largest(values: list, z: int) -> float:
    s = sorted(values, reverse=True)
    return s[z] if len(s) > z else 0.0

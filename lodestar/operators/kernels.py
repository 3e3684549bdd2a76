"""NumPy kernels that run inside Spark tasks, one group at a time.

Distances are accumulated one dimension at a time, left to right, with the
square root taken last: the same operations, in the same order, as the Spark
expressions in :mod:`lodestar.functions.geometry`.  A distance computed here
therefore equals the one Spark computes for the same pair, and ties break the
same way on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FULL_MATRIX_MAX = 4096
#: Distances computed at once where there is no full matrix; so few stay in the processor's cache.
BLOCK_PAIRS = 65_536


def distances_to(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Distances from every row of ``points`` (n x d) to one ``center`` (d)."""
    acc = None
    for j in range(points.shape[1]):
        diff = points[:, j] - center[j]
        sq = diff * diff
        acc = sq if acc is None else acc + sq
    if acc is None:
        return np.zeros(points.shape[0])
    return np.sqrt(acc)


def distance_block(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances between every row of ``rows`` (b x d) and ``points`` (n x d)."""
    acc = None
    for j in range(points.shape[1]):
        diff = rows[:, j][:, None] - points[:, j][None, :]
        sq = diff * diff
        acc = sq if acc is None else acc + sq
    if acc is None:
        return np.zeros((rows.shape[0], points.shape[0]))
    return np.sqrt(acc)


def farthest_first(points: np.ndarray, k: int) -> list[int]:
    """Indices of up to k farthest-first picks over ordered ``points``.

    The first pick is row 0; each next pick is the row farthest from its
    nearest pick (``argmax`` returns the earliest row on a tie).  Stops early
    when that distance is 0, so picks are distinct locations.
    """
    n = points.shape[0]
    if n == 0 or k < 1:
        return []
    picks = [0]
    nearest = np.full(n, np.inf)
    last = 0
    while len(picks) < k:
        nearest = np.minimum(nearest, distances_to(points, points[last]))
        j = int(np.argmax(nearest))
        if not nearest[j] > 0.0:
            break
        picks.append(j)
        last = j
    return picks


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """For every row, the position in ``centers`` of its nearest center (lowest on ties)."""
    best = np.full(len(points), np.inf)
    owner = np.zeros(len(points), dtype=np.int64)
    for pos, center in enumerate(centers):
        d = distances_to(points, center)
        owner[d < best] = pos
        np.minimum(best, d, out=best)
    return owner


def _places_between(low: np.ndarray, high: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, place)`` for every place in ``[low, high)`` of each row, at most about ``most`` at once."""
    counts = np.maximum(high - low, 0)
    ends = np.cumsum(counts)
    start = 0
    while start < len(low):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        part = counts[start:stop]
        rows = np.repeat(np.arange(start, stop), part)
        yield rows, np.arange(len(rows)) + np.repeat(low[start:stop] - np.cumsum(part) + part, part)
        start = stop


def weights_near(
    centers: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """For every center, the weight of the points within ``radius``; weights are whole numbers.

    A matrix product gives squared distances that are off by ``slack`` at most.  Only
    pairs that this leaves open are compared by their exact distances.
    """
    total = np.zeros(len(centers))
    if not len(points) or not len(centers):
        return total
    own, other = (centers * centers).sum(axis=1), (points * points).sum(axis=1)
    slack = 1e-15 * (centers.shape[1] + 4) * (own.max() + other.max() + radius * radius)
    turned, weights = -2.0 * points.T, weights.astype(np.float64)
    step = max(1, BLOCK_PAIRS // len(points))
    for start in range(0, len(centers), step):
        rows = centers[start : start + step]
        if np.isfinite(slack) and slack > 1e-290:
            squares = rows @ turned
            squares += other
            limit = (radius * radius - own[start : start + step])[:, None]
            inside = squares <= limit - slack
            i, j = np.nonzero((squares <= limit + slack) ^ inside)
            acc = np.zeros(len(i))
            for axis in range(points.shape[1]):
                diff = rows[i, axis] - points[j, axis]
                acc += diff * diff
            inside[i, j] = np.sqrt(acc) <= radius
        else:
            inside = distance_block(rows, points) <= radius
        total[start : start + step] = inside.astype(np.float64) @ weights
    return total


def ball_sums(
    centers: np.ndarray,
    center_tile: np.ndarray,
    points: np.ndarray,
    point_tile: np.ndarray,
    weights: np.ndarray,
    radius: np.ndarray,
    bands: int | None = None,
) -> np.ndarray:
    """For every center, the weight of its tile's points within its radius, which is above 0.

    The points of a tile lie in strips, ``bands`` of them to a radius (by default more for
    fuller tiles), and in order of their first coordinate.  In one strip, the points that are surely inside a ball are
    neighbours in that order, and a difference of running sums gives their weight.  Only
    points between the surely-inside and the surely-outside ones are compared, which
    leaves about an eighth of the ball.  Points with more than two coordinates are all
    compared.  ``radius`` is one value per tile.
    """
    total = np.zeros(len(centers), dtype=np.int64)
    if not len(centers) or not len(points):
        return total
    if centers.shape[1] > 2:
        mine, theirs = (np.argsort(tile, kind="stable") for tile in (center_tile, point_tile))
        steps = np.arange(len(radius) + 1)
        ends, other_ends = np.searchsorted(center_tile[mine], steps), np.searchsorted(point_tile[theirs], steps)
        for t in np.unique(center_tile):
            rows, near = mine[ends[t] : ends[t + 1]], theirs[other_ends[t] : other_ends[t + 1]]
            total[rows] = weights_near(centers[rows], points[near], weights[near], radius[t])
        return total
    if bands is None:
        bands = int(np.clip(np.sqrt(np.bincount(point_tile).max() / 8), 1, 16))
    # Coordinates in radii from the tile's corner; the slack covers all rounding below.
    slack = 1e-6
    corner = np.full((len(radius), 2), np.inf)
    for xs, tile in ((centers, center_tile), (points, point_tile)):
        for j in range(min(2, xs.shape[1])):
            np.minimum.at(corner[:, j], tile, xs[:, j])
    corner[~np.isfinite(corner)] = 0.0

    def placed(xs: np.ndarray, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        across = (xs[:, 0] - corner[tile, 0]) / radius[tile]
        up = (xs[:, 1] - corner[tile, 1]) / radius[tile] if xs.shape[1] > 1 else np.zeros(len(xs))
        return across, up

    across, up = placed(points, point_tile)
    at, height = placed(centers, center_tile)
    width = max(across.max(), at.max()) + 4.0
    strips = int(max(up.max(), height.max()) * bands) + 2 * bands + 4
    strip = np.floor(up * bands).astype(np.int64) + bands + 1
    line = (point_tile * strips + strip) * width + across + 1.5
    order = np.argsort(line, kind="stable")
    line, points = line[order], points[order]
    before = np.append(0, np.cumsum(weights[order]))
    own = np.floor(height * bands).astype(np.int64) + bands + 1
    for step in range(-bands - 1, bands + 2):
        bottom = (own + step - bands - 1) / bands - height
        top = bottom + 1 / bands
        nearest = np.maximum(0.0, np.maximum(bottom, -top))
        farthest = np.maximum(np.abs(bottom), np.abs(top))
        reach = np.sqrt(np.maximum(0.0, 1.0 + slack - nearest * nearest)) + slack
        sure = np.sqrt(np.maximum(0.0, 1.0 - slack - farthest * farthest)) - slack
        start = (center_tile * strips + own + step) * width + at + 1.5
        low, high = np.searchsorted(line, start - reach), np.searchsorted(line, start + reach, side="right")
        low = np.where(nearest <= 1.0 + slack, low, high)
        inner = np.maximum(sure, 0.0)
        first = np.clip(np.searchsorted(line, start - inner), low, high)
        last = np.clip(np.searchsorted(line, start + inner, side="right"), low, high)
        first, last = np.where(sure > 0, first, high), np.where(sure > 0, last, high)
        total += before[last] - before[first]
        for a, b in ((low, first), (last, high)):
            for rows, places in _places_between(a, b, 2_000_000):
                acc = np.zeros(len(rows))
                for j in range(points.shape[1]):
                    diff = centers[rows, j] - points[places, j]
                    acc += diff * diff
                inside = np.sqrt(acc) <= radius[center_tile[rows]]
                np.add.at(total, rows[inside], (before[places + 1] - before[places])[inside])
    return total


class _Distances:
    """Pairwise distances of one group: a full matrix when small, else row blocks."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.n = points.shape[0]
        self.full = distance_block(points, points) if self.n <= FULL_MATRIX_MAX else None

    def row(self, i: int) -> np.ndarray:
        if self.full is not None:
            return self.full[i]
        return distances_to(self.points, self.points[i])

    def ball_weights(self, radius: float, weights: np.ndarray) -> np.ndarray:
        """For every row x, the sum of ``weights`` over rows within ``radius`` of x."""
        if self.full is not None:
            return (self.full <= radius).astype(np.float64) @ weights
        near = np.flatnonzero(weights)
        return weights_near(self.points, self.points[near], weights[near], radius)


def _least_distance(points: np.ndarray, nonzero: bool) -> float | None:
    if points.shape[0] < 2:
        return None
    d = distance_block(points, points)
    iu = np.triu_indices(points.shape[0], 1)
    vals = d[iu]
    if nonzero:
        vals = vals[vals > 0.0]
    return float(vals.min()) if vals.size else None


def first_distinct(points: np.ndarray, m: int) -> np.ndarray:
    """The first ``m`` distinct locations of ``points``, in row order."""
    seen: set[bytes] = set()
    keep = []
    for i in range(points.shape[0]):
        key = points[i].tobytes()
        if key not in seen:
            seen.add(key)
            keep.append(i)
            if len(keep) == m:
                break
    return points[keep]


def spread(points: np.ndarray, m: int) -> float:
    """A distance that ``m`` locations of ``points`` keep from each other; 0 if there are fewer."""
    picks = points[farthest_first(points, m)]
    return _least_distance(picks, nonzero=False) or 0.0 if len(picks) == m else 0.0


def too_small(cover_radius: float, apart: float) -> bool:
    """Whether no ball of ``cover_radius`` holds two locations that are ``apart``.

    With k + z + 1 such locations, k balls leave more than z uncovered, wherever they lie.
    The margins keep rounding, overflow and underflow of distances out of the answer.
    """
    return 1e-150 < apart < np.inf and 2.0 * cover_radius < apart * (1.0 - 1e-9)


def greedy_cover(
    points: np.ndarray, weights: np.ndarray, k: int, z: float, alpha: float, m: int
) -> tuple[list[int], float, float, int]:
    """Weighted k-center with z outliers, by greedy cover and radius doubling.

    ``points`` are ordered (row order decides every tie).  The starting
    radius is half the least distance among the first ``m`` rows, 0 for a
    single row.  Each guess starts with no centers and everything
    uncovered; while fewer than k centers are chosen and weight is
    uncovered, it takes the row (covered rows allowed) with the most
    uncovered weight within ``(1 + 2 alpha) r`` and covers everything within
    ``(3 + 4 alpha) r``, both inclusive.  The guess succeeds when at most z
    weight is uncovered; otherwise r doubles.  After a failed r = 0 the next
    radius is half the least nonzero distance among the first ``m``
    distinct locations.  Returns (center rows, initial r, final r, guesses).

    Guesses that must fail, because ``m`` = k + z + 1 locations are too far apart, are
    counted but not tried.  After a pick, ball weights change by what it has covered.
    """
    n = points.shape[0]
    if n == 0:
        return [], 0.0, 0.0, 0
    dist = _Distances(points)
    first = _least_distance(points[:m], nonzero=False)
    r = 0.0 if first is None else first / 2.0
    initial = r
    weights = weights.astype(np.float64)
    guesses = 0
    apart = spread(points, m)
    while True:
        guesses += 1
        if too_small((3.0 + 4.0 * alpha) * r, apart):
            r = r * 2.0 if r else _least_distance(first_distinct(points, m), nonzero=True) / 2.0
            continue
        uncovered = np.ones(n, dtype=bool)
        left = float(weights.sum())
        centers: list[int] = []
        ball_radius = (1.0 + 2.0 * alpha) * r
        cover_radius = (3.0 + 4.0 * alpha) * r
        ball = newly = None
        while len(centers) < k and left > 0:
            if ball is None or 2 * np.count_nonzero(newly) > np.count_nonzero(newly | uncovered):
                ball = dist.ball_weights(ball_radius, np.where(uncovered, weights, 0.0))
            else:
                ball -= dist.ball_weights(ball_radius, np.where(newly, weights, 0.0))
            j = int(np.argmax(ball))
            centers.append(j)
            newly = uncovered & (dist.row(j) <= cover_radius)
            left -= float(weights[newly].sum())
            uncovered &= ~newly
        if left <= z:
            return centers, initial, r, guesses
        if r == 0.0:
            nxt = _least_distance(first_distinct(points, m), nonzero=True)
            if nxt is None:
                return centers, initial, r, guesses
            r = nxt / 2.0
        else:
            r *= 2.0

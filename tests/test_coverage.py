import random

import numpy as np
import pytest

from lodestar.operators import coverage, kernels
from lodestar.sources.tables import pickups


def greedy(rows, k, r):
    """Chosen ids and what each adds, by comparing all points with each other."""
    rows = sorted(rows)
    xs = np.array([c for _, c in rows])
    within = kernels.distance_block(xs, xs) <= r
    open_to, found, total = np.ones(len(rows), dtype=int), [], 0
    for rank in range(1, k + 1):
        gains = within @ open_to
        best = int(np.argmax(gains))
        if gains[best] == 0:
            break
        total += gains[best]
        found.append((rank, rows[best][0], list(xs[best]), gains[best], total))
        open_to[within[best]] = 0
    return found


def places(n, spread, dims=2, seed=5):
    rng = random.Random(seed)
    return [(i, [float(rng.randint(0, spread)) for _ in range(dims)]) for i in range(n)]


def frame(spark, rows):
    rows = random.Random(0).sample(rows, len(rows))
    return spark.createDataFrame(rows, "id bigint, coords array<double>")


@pytest.mark.parametrize("rows,r", [(places(900, 60), 5.0), (places(400, 9), 1.0), (places(300, 8, 3), 2.0)])
@pytest.mark.parametrize("area_rows", [20_000, 40])
def test_coverage_equals_counting_all_points(spark, rows, r, area_rows, monkeypatch):
    monkeypatch.setattr(coverage, "AREA_ROWS", area_rows)
    found = coverage.greedy_coverage(frame(spark, rows), 12, r).orderBy("rank").collect()
    assert [tuple(x) for x in found] == greedy(rows, 12, r)


def test_coverage_ends_when_all_points_are_covered(spark):
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [9.0, 0.0])]
    found = coverage.greedy_coverage(frame(spark, rows), 5, 1.0).orderBy("rank").collect()
    assert [(x.id, x.newly_covered, x.total_covered) for x in found] == [(1, 2, 2), (3, 1, 3)]
    assert coverage.greedy_coverage(frame(spark, rows).where("id > 5"), 5, 1.0).collect() == []


@pytest.mark.parametrize("dims", [1, 2, 3])
@pytest.mark.parametrize("bands", [None, 1, 16])
def test_ball_sums_equal_comparing_all_points(dims, bands):
    rng = np.random.default_rng(dims)
    for xs in (rng.random((500, dims)), rng.integers(0, 9, (500, dims)).astype(float)):
        tile, weights, radius = rng.integers(0, 3, 500), rng.integers(0, 5, 500), np.array([0.2, 1.0, 3.0])
        found = kernels.ball_sums(xs, tile, xs, tile, weights, radius, bands)
        near = kernels.distance_block(xs, xs) <= radius[tile][:, None]
        assert (found == (near & (tile[:, None] == tile)) @ weights).all()

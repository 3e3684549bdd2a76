import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.operators import distance, kernels
from lodestar.plans import points as q
from lodestar.sources.points import valid_points
from lodestar.sources.tables import point_sets, points
from tests import bruteforce as bf


def _frame(spark, coords, weights=None, group=None):
    rows = []
    for i, c in enumerate(coords):
        c = [float(x) for x in (c if isinstance(c, (list, tuple)) else [c])]
        rows.append((group or 0, i, c, (weights or [1] * len(coords))[i]))
    return spark.createDataFrame(rows, "g int, id bigint, coords array<double>, weight bigint")


@pytest.mark.parametrize("z,expected", [(0, 7.0), (1, 7.0), (2, 1.0), (3, 0.0), (9, 0.0)])
def test_objective_counts_equal_distances_separately(spark, z, expected):
    pts = _frame(spark, [0, 1, 7, -7])
    centers = pts.where("id = 0").select("g", F.lit(0).alias("rank"), "id", "coords")
    assigned = distance.nearest_center(pts, centers, ["g"], 1)
    groups = pts.select("g").distinct()
    got = distance.kth_largest_distance(assigned, groups, ["g"], z).first().objective
    assert got == expected


def _valid_sets(spark, folder):
    return valid_points(points(spark, folder), point_sets(spark, folder))


def _by_set(df):
    out = {}
    for r in df.orderBy("set_id", "id").collect():
        out.setdefault(r.set_id, []).append((r.id, list(r.coords)))
    return out


def test_farthest_first_matches_brute_force(spark, sf001):
    valid = _valid_sets(spark, sf001)
    got = q.farthest_first_centers(spark, sf001).collect()
    picks = {}
    for r in got:
        picks.setdefault(r.set_id, {})[r.rank] = r.point_id
    for set_id, members in _by_set(valid).items():
        expected = [members[i][0] for i in bf.farthest_first([c for _, c in members], 6)]
        assert [picks[set_id][i] for i in range(len(expected))] == expected
        assert len(picks[set_id]) == len(expected)


def test_coreset_matches_brute_force_and_weights_sum(spark, sf001):
    valid = _valid_sets(spark, sf001)
    core = q.weighted_coreset(spark, sf001).collect()
    got = {}
    for r in core:
        got.setdefault((r.set_id, r.bucket), []).append((r.rank, r.point_id, r.weight))
    for set_id, members in _by_set(valid).items():
        for b in range(4):
            part = [(i, c) for i, c in members if i % 4 == b]
            if not part:
                continue
            coords = [c for _, c in part]
            picks = bf.farthest_first(coords, 14)
            w = bf.weights(coords, picks)
            expected = [(rank, part[p][0], w[rank]) for rank, p in enumerate(picks)]
            assert sorted(got[(set_id, b)]) == expected
            assert sum(w) == len(part)


def test_kcenter_report_scores_full_set(spark, sf001):
    report = {r.set_id: r for r in q.kcenter_report(spark, sf001).collect()}
    centers = {}
    for r in q.kcenter_outliers(spark, sf001).collect():
        centers.setdefault(r.set_id, []).append(r.point_id)
    for set_id, members in _by_set(_valid_sets(spark, sf001)).items():
        coords = dict(members)
        ds = [min(bf.dist(c, coords[i]) for i in centers[set_id]) for c in coords.values()]
        row = report[set_id]
        assert row.n == len(members)
        assert row.n_centers == len(centers[set_id]) <= 8
        assert row.objective == bf.kth_largest(ds, 5)
        assert (row.k, row.z, row.buckets) == (8, 5, 4)


def test_planted_groups_get_one_center_each(spark, sf001):
    report = q.kcenter_report(spark, sf001).where("set_id = 1").first()
    assert report.n_centers == 8
    assert report.objective < report.final_radius * 11 * 2


def _odd_groups():
    """Made-up groups: repeated locations, a single point, one location only,
    a start radius of 0 that must be escaped, and a spread-out cloud."""
    import random

    rnd = random.Random(11)
    cloud = [(round(rnd.gauss(0, 3), 2), round(rnd.gauss(0, 1), 2)) for _ in range(40)]
    cloud[7] = cloud[3]
    return {
        0: [(0, 0), (0, 0), (1, 0), (5, 5), (5, 5), (9, 1), (2, 2), (8, 8), (0, 1), (7, 7)],
        1: [(4, 4)],
        2: [(2, 2)] * 5,
        3: [(0, 0)] * 6 + [(6, 0), (10, 0), (30, 0), (31, 0)],
        4: cloud,
    }


def test_sequential_report_matches_brute_force(spark, sf001):
    got = {r.set_id: r for r in q.kcenter_sequential_report(spark, sf001).collect()}
    sets = _by_set(_valid_sets(spark, sf001))
    assert set(got) == set(sets)
    for set_id in (5, 7, 8):
        rows = sets[set_id]
        pts = [c for _, c in rows]
        ids, r0, r1, guesses = bf.greedy_cover(pts, [1] * len(pts), 8, 5, 0.0)
        dists = [min(bf.dist(p, pts[i]) for i in ids) for p in pts]
        r = got[set_id]
        assert (r.n, r.k, r.z, r.n_centers) == (len(pts), 8, 5, len(ids))
        assert (r.initial_radius, r.final_radius, r.guesses) == (r0, r1, guesses)
        assert r.objective == bf.kth_largest(dists, 5)


def test_coreset_sweep_rows_equal_single_runs(spark, sf001):
    sweep = q.coreset_size_sweep(spark, sf001, bucket_counts=(1, 4)).collect()
    assert {(r.set_id, r.buckets) for r in sweep} == {
        (s, b) for s in range(1, 9) for b in (1, 4)
    }
    single = {r.set_id: r for r in q.kcenter_report(spark, sf001, buckets=4).collect()}
    for r in sweep:
        if r.buckets == 4:
            assert r == single[r.set_id]


def _random_groups(spark, groups, size, spread):
    """Random points on a grid of ``spread`` x ``spread`` places, thus with ties and repeats."""
    rnd = random.Random(3)
    rows = [(g, g * 10_000 + i, [float(rnd.randint(0, spread)), float(rnd.randint(0, spread))])
            for g in range(groups) for i in range(size)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "g int, id bigint, coords array<double>")


@pytest.mark.parametrize("offset", [0.0, 1e7])
@pytest.mark.parametrize("dim", [2, 3, 8])
def test_weights_near_are_exact_on_the_edge_of_a_ball(dim, offset):
    rng = np.random.default_rng(dim)
    points = rng.integers(0, 4, (300, dim)) * 0.1 + offset
    weights = rng.integers(1, 5, 300)
    for radius in kernels.distances_to(points, points[0])[1:6]:
        want = (kernels.distance_block(points, points) <= radius) @ weights
        assert kernels.weights_near(points, points, weights, radius).tolist() == want.tolist()

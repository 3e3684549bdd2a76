"""Clustering queries over the stored point sets (``points`` and ``point_sets``).

Only valid points take part: non-null coords with exactly the set's number
of elements, all finite.  Work is within each ``set_id``; the smallest
``point_id`` decides every tie.  Sets have different dimensions, so
distances use the general array form.  The ``*_SQL`` constants state the
same results in plain SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import distance
from lodestar.operators.traversal import farthest_first, weighted_coreset as coreset_op
from lodestar.plans import kcenter
from lodestar.session import materialize
from lodestar.sources import points as pts
from lodestar.sources.tables import point_sets, points

log = logging.getLogger(__name__)

SET = ["set_id"]
N_CENTERS = 5


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return pts.valid_points(points(spark, folder), point_sets(spark, folder))


def _fixed_centers(valid: DataFrame) -> DataFrame:
    return distance.earliest_points(valid, SET, N_CENTERS)


def _assigned(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return distance.nearest_center(valid, _fixed_centers(valid), SET, N_CENTERS)


def _sets_with_points(valid: DataFrame) -> DataFrame:
    return valid.select("set_id").distinct()


VALID_POINTS_SQL = """
WITH valid AS (
  SELECT p.point_id AS id, p.set_id, p.coords
  FROM points p JOIN point_sets s USING (set_id)
  WHERE p.coords IS NOT NULL AND len(p.coords) = s.dim
    AND len(list_filter(p.coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
"""

CENTERS_SQL = VALID_POINTS_SQL + """
centers AS (
  SELECT set_id, id AS center_id, coords AS c_coords, rn - 1 AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY id) AS rn FROM valid)
  WHERE rn <= 5),
dists AS (
  SELECT v.id, v.set_id, c.center_id, c.rank,
         sqrt(list_reduce(list_transform(range(1, len(v.coords) + 1),
              lambda i: (v.coords[i] - c.c_coords[i]) * (v.coords[i] - c.c_coords[i])),
              lambda a, b: a + b)) AS distance
  FROM valid v JOIN centers c USING (set_id)),
assigned AS (
  SELECT id, set_id, center_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, rank) AS rn FROM dists)
  WHERE rn = 1)
"""


def invalid_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points that cannot be clustered, with the first reason."""
    return pts.invalid_points(points(spark, folder), point_sets(spark, folder))


INVALID_POINTS_SQL = """
SELECT point_id, set_id, reason FROM (
  SELECT p.point_id, p.set_id,
    CASE WHEN p.coords IS NULL THEN 'null'
         WHEN s.dim IS NULL OR len(p.coords) <> s.dim THEN 'wrong_dim'
         WHEN len(list_filter(p.coords, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
           THEN 'non_finite' END AS reason
  FROM points p LEFT JOIN point_sets s USING (set_id))
WHERE reason IS NOT NULL
"""


def count_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and valid points of every set."""
    return pts.count_points(points(spark, folder), point_sets(spark, folder))


COUNT_POINTS_SQL = VALID_POINTS_SQL + """
nrows AS (SELECT set_id, count(*) AS n_rows FROM points GROUP BY set_id),
nvalid AS (SELECT set_id, count(*) AS n_valid FROM valid GROUP BY set_id)
SELECT s.set_id, coalesce(r.n_rows, 0) AS n_rows, coalesce(v.n_valid, 0) AS n_valid
FROM point_sets s LEFT JOIN nrows r USING (set_id) LEFT JOIN nvalid v USING (set_id)
"""


def assign_buckets(spark: SparkSession, folder: str, buckets: int = 4) -> DataFrame:
    """Bucket of every valid point: point_id modulo L."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    return _valid(spark, folder).select(
        F.col("id").alias("point_id"),
        "set_id",
        F.pmod("id", F.lit(buckets)).cast("int").alias("bucket"),
    )


ASSIGN_BUCKETS_SQL = VALID_POINTS_SQL + """
x AS (SELECT 1)
SELECT id AS point_id, set_id, CAST(id % 4 AS INTEGER) AS bucket FROM valid
"""


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point with its nearest of the set's five earliest points."""
    return _assigned(spark, folder).select(
        F.col("id").alias("point_id"), "set_id", "center_id", "distance"
    )


NEAREST_CENTER_SQL = CENTERS_SQL + """
SELECT id AS point_id, set_id, center_id, distance FROM assigned
"""


def uncovered_points(spark: SparkSession, folder: str, r: float = 5.0) -> DataFrame:
    """Valid points farther than r from every center of their set."""
    return _assigned(spark, folder).where(F.col("distance") > F.lit(r)).select(
        F.col("id").alias("point_id"), "set_id"
    )


UNCOVERED_POINTS_SQL = CENTERS_SQL + """
SELECT id AS point_id, set_id FROM assigned WHERE distance > 5.0
"""


def center_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid points whose nearest center each center is."""
    valid = _valid(spark, folder)
    centers = _fixed_centers(valid)
    assigned = distance.nearest_center(valid, centers, SET, N_CENTERS)
    return distance.center_weights(assigned, centers, SET)


CENTER_WEIGHTS_SQL = CENTERS_SQL + """
SELECT c.set_id, c.center_id, coalesce(w.weight, 0) AS weight
FROM centers c LEFT JOIN
  (SELECT center_id, count(*) AS weight FROM assigned GROUP BY center_id) w USING (center_id)
"""


def coverage_check(spark: SparkSession, folder: str, r: float = 5.0, z: int = 5) -> DataFrame:
    """Whether the fixed centers cover all but at most z points within r."""
    return distance.coverage_check(_assigned(spark, folder), SET, r, z)


COVERAGE_CHECK_SQL = CENTERS_SQL + """
SELECT set_id, count(*) AS total_weight,
       CAST(sum(CASE WHEN distance > 5.0 THEN 1 ELSE 0 END) AS BIGINT) AS uncovered_weight,
       sum(CASE WHEN distance > 5.0 THEN 1 ELSE 0 END) <= 5 AS feasible
FROM assigned GROUP BY set_id
"""


def label_outliers(spark: SparkSession, folder: str, z: int = 5) -> DataFrame:
    """Every valid point's nearest center, with the z farthest of each set flagged."""
    labeled = distance.label_outliers(_assigned(spark, folder), SET, z)
    return labeled.select(
        F.col("id").alias("point_id"), "set_id", "center_id", "distance", "is_outlier"
    )


LABEL_OUTLIERS_SQL = CENTERS_SQL + """
SELECT id AS point_id, set_id, center_id, distance,
       row_number() OVER (PARTITION BY set_id ORDER BY distance DESC, id) <= 5 AS is_outlier
FROM assigned
"""


def pairwise_distances(spark: SparkSession, folder: str, k: int = 8, z: int = 5) -> DataFrame:
    """Distances between all pairs of each set's first k+z+1 valid points."""
    first = distance.earliest_points(_valid(spark, folder), SET, k + z + 1)
    return distance.pairwise_distances(first, SET)


FIRST_POINTS_SQL = VALID_POINTS_SQL + """
firsts AS (
  SELECT set_id, id, coords FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY id) AS rn FROM valid)
  WHERE rn <= 14),
pairs AS (
  SELECT a.set_id, a.id AS left_id, b.id AS right_id,
         sqrt(list_reduce(list_transform(range(1, len(a.coords) + 1),
              lambda i: (a.coords[i] - b.coords[i]) * (a.coords[i] - b.coords[i])),
              lambda x, y: x + y)) AS distance
  FROM firsts a JOIN firsts b ON a.set_id = b.set_id AND a.id < b.id)
"""

PAIRWISE_DISTANCES_SQL = FIRST_POINTS_SQL + "SELECT set_id, left_id, right_id, distance FROM pairs"


def initial_radius(spark: SparkSession, folder: str, k: int = 8, z: int = 5) -> DataFrame:
    """Half the least distance among each set's first k+z+1 valid points."""
    return distance.initial_radius(_valid(spark, folder), SET, k + z + 1)


INITIAL_RADIUS_SQL = FIRST_POINTS_SQL + """
SELECT s.set_id, p.radius
FROM (SELECT DISTINCT set_id FROM firsts) s
LEFT JOIN (SELECT set_id, min(distance) / 2 AS radius FROM pairs GROUP BY set_id) p USING (set_id)
"""


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    """The valid point farthest from its nearest fixed center, per set."""
    far = distance.farthest_point(_assigned(spark, folder), SET)
    return far.select("set_id", F.col("id").alias("point_id"), "distance")


FARTHEST_POINT_SQL = CENTERS_SQL + """
SELECT set_id, id AS point_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY distance DESC, id) AS rn
  FROM assigned)
WHERE rn = 1
"""


def kcenter_objective(spark: SparkSession, folder: str, z: int = 5) -> DataFrame:
    """The (z+1)-th largest nearest-center distance per set."""
    valid = _valid(spark, folder)
    assigned = distance.nearest_center(valid, _fixed_centers(valid), SET, N_CENTERS)
    return distance.kth_largest_distance(assigned, _sets_with_points(valid), SET, z)


KCENTER_OBJECTIVE_SQL = CENTERS_SQL + """
SELECT s.set_id, coalesce(o.objective, 0.0) AS objective
FROM (SELECT DISTINCT set_id FROM valid) s LEFT JOIN (
  SELECT set_id, distance AS objective FROM (
    SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY distance DESC, id) AS rn
    FROM assigned) WHERE rn = 6) o USING (set_id)
"""


def farthest_first_centers(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Farthest-first traversal over each whole set: up to k spread centers."""
    picks = farthest_first(_valid(spark, folder), SET, k, kernel_rows=0)
    return picks.select("set_id", "rank", F.col("id").alias("point_id"))


def weighted_coreset(
    spark: SparkSession, folder: str, buckets: int = 4, k: int = 8, z: int = 5
) -> DataFrame:
    """Farthest-first representatives of every (set, bucket), with weights."""
    core = coreset_op(_valid(spark, folder), SET, buckets, k + z + 1)
    return core.select("set_id", "bucket", "rank", F.col("id").alias("point_id"), "weight")


def kcenter_outliers(
    spark: SparkSession, folder: str, k: int = 8, z: int = 5, buckets: int = 4
) -> DataFrame:
    """k centers per set covering all but at most z points, via a weighted coreset."""
    centers = kcenter.kcenter_outliers(_valid(spark, folder), SET, k, z, buckets)
    return centers.select(
        "set_id", "rank", F.col("id").alias("point_id"), "initial_radius", "final_radius", "guesses"
    )


def kcenter_report(
    spark: SparkSession, folder: str, k: int = 8, z: int = 5, buckets: int = 4
) -> DataFrame:
    """Per set: size, parameters, radii, guesses and the objective on the full set."""
    result = kcenter.run_kcenter_job(spark, _valid(spark, folder), SET, k, z, buckets)
    log.info("kcenter_report phase seconds: %s", result.times)
    return result.report


def kcenter_sequential_report(
    spark: SparkSession, folder: str, k: int = 8, z: int = 5
) -> DataFrame:
    """Per set: the greedy cover on all valid points (unit weights, alpha 0,
    no coreset) with its radii, guesses and objective on the whole set.

    This is the single-machine algorithm, run for every set in parallel; its
    objective is the yardstick for the coreset job of :func:`kcenter_report`.
    """
    return kcenter.sequential_report(_valid(spark, folder), SET, k, z)


def coreset_size_sweep(
    spark: SparkSession, folder: str, k: int = 8, z: int = 5,
    bucket_counts: tuple[int, ...] = (1, 2, 4, 8),
) -> DataFrame:
    """The coreset job's report per set for several bucket counts L.

    The coreset depends on how points are spread over buckets, so its
    objective changes with L; this lays the runs side by side, one row per
    (set, L).  The points are validated and stored once and every run reads
    the stored copy.
    """
    stored = materialize(_valid(spark, folder).select(*SET, "id", "coords"))
    reports = [
        kcenter.run_kcenter_job(spark, stored, SET, k, z, buckets).report
        for buckets in bucket_counts
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out

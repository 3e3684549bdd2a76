"""Distances from points to a few centers, and what follows from them.

Centers are small: at most k per group.  They are packed into one row per
group holding an array of ``(rank, id, coords)`` structs, and that row is
joined to the points on the group key (broadcast when the packed table is
proven small, otherwise shuffled).  Each point then finds its nearest center
with ``array_min`` over ``(distance, rank, id)`` structs, so the lowest rank
wins a tie and the points are never shuffled or paired row by row.

With no group columns the single packed row is attached as a scalar
subquery instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geometry import euclidean_distance, euclidean_distance_fixed
from lodestar.operators.ordering import top_rows
from lodestar.session import bounded_broadcast

BROADCAST_BYTES = 64 * 1024 * 1024


def distance_expr(a: Column, b: Column, dim: int | None) -> Column:
    """Euclidean distance, unrolled when the dimension is known."""
    if dim is not None:
        return euclidean_distance_fixed(a, b, dim)
    return euclidean_distance(a, b)


def pack_centers(centers: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per group: ``*group, _centers`` sorted by rank."""
    packed = F.array_sort(F.collect_list(F.struct("rank", "id", "coords")))
    if group:
        return centers.groupBy(*group).agg(packed.alias("_centers"))
    return centers.agg(packed.alias("_centers"))


def attach_centers(
    points: DataFrame,
    centers: DataFrame,
    group: Sequence[str],
    k: int,
    dim: int | None,
) -> DataFrame:
    """``points`` with a ``_centers`` column holding their group's centers."""
    packed = pack_centers(centers, group)
    if not group:
        return points.withColumn("_centers", packed.scalar())
    row_bytes = max(1, k) * (8 * (dim or 16) + 32) + 64
    side, _ = bounded_broadcast(packed, max(1, BROADCAST_BYTES // row_bytes))
    return points.join(side, list(group), "inner")


def nearest_of(centers: Column, coords: Column, dim: int | None) -> Column:
    """``struct(d, r, i)``: distance, rank and id of the nearest of ``centers``.

    ``centers`` is an array of ``(rank, id, coords)`` structs; the lowest
    rank wins a tie because structs compare field by field.
    """
    return F.array_min(
        F.transform(
            centers,
            lambda c: F.struct(
                distance_expr(coords, c["coords"], dim).alias("d"),
                c["rank"].alias("r"),
                c["id"].alias("i"),
            ),
        )
    )


def literal_centers(rows: Sequence[tuple[int, int, Sequence[float]]]) -> Column:
    """A constant array of ``(rank, id, coords)`` structs for a few fixed centers."""
    return F.array(
        *[
            F.struct(
                F.lit(rank).cast("int").alias("rank"),
                F.lit(cid).cast("bigint").alias("id"),
                F.array(*[F.lit(float(x)) for x in coords]).alias("coords"),
            )
            for rank, cid, coords in rows
        ]
    )


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    group: Sequence[str] = (),
    k: int = 16,
    dim: int | None = None,
) -> DataFrame:
    """``points`` plus ``center_id, center_rank, distance`` of the nearest center.

    ``centers`` holds ``*group, rank, id, coords``; ``k`` bounds the centers
    per group (used only to size the broadcast check) and ``dim`` unrolls
    the distance when every point has that many coordinates.
    """
    withc = attach_centers(points, centers, group, k, dim)
    return withc.withColumn("_best", nearest_of(F.col("_centers"), F.col("coords"), dim)).select(
        *points.columns,
        F.col("_best.i").alias("center_id"),
        F.col("_best.r").alias("center_rank"),
        F.col("_best.d").alias("distance"),
    )


def earliest_points(points: DataFrame, group: Sequence[str], n: int) -> DataFrame:
    """``*group, rank, id, coords``: the n smallest ids of each group, rank from 0."""
    top = top_rows(points, group, [F.col("id").asc()], n, "_rank")
    return top.select(*group, (F.col("_rank") - 1).cast("int").alias("rank"), "id", "coords")


def farthest_point(assigned: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, id, distance``: the point farthest from its nearest center.

    The earliest id wins a tie: the maximum is taken over
    ``(distance, -id)``, a partial aggregate with one row per group and task.
    """
    best = F.max(F.struct(F.col("distance").alias("d"), (-F.col("id")).alias("neg_id")))
    agg = assigned.groupBy(*group).agg(best.alias("_b")) if group else assigned.agg(best.alias("_b"))
    return agg.select(*group, (-F.col("_b.neg_id")).alias("id"), F.col("_b.d").alias("distance"))


def kth_largest_distance(
    assigned: DataFrame, groups: DataFrame | None, group: Sequence[str], z: int
) -> DataFrame:
    """``*group, objective``: the (z+1)-th largest distance per group.

    Equal distances count separately; a group with z or fewer points gets
    0.0.  ``groups`` lists the groups to report (one row each); with no
    group columns the result is one row.
    """
    if z < 0:
        raise ValueError("z must be non-negative")
    top = top_rows(assigned, group, [F.col("distance").desc(), F.col("id").asc()], z + 1, "_rank")
    kth = top.where(F.col("_rank") == z + 1).select(*group, F.col("distance").alias("objective"))
    if group:
        return groups.select(*group).join(kth, list(group), "left").select(
            *group, F.coalesce("objective", F.lit(0.0)).alias("objective")
        )
    return assigned.sparkSession.range(1).select(
        F.coalesce(kth.select(F.max("objective")).scalar(), F.lit(0.0)).alias("objective")
    )


def label_outliers(assigned: DataFrame, group: Sequence[str], z: int) -> DataFrame:
    """``assigned`` plus ``is_outlier``: the z farthest points of each group.

    Points are ordered by distance descending, then id ascending.  The top z
    of each group are at most z times the number of groups, and are joined
    back by group and id.
    """
    if z < 0:
        raise ValueError("z must be non-negative")
    top = top_rows(assigned, group, [F.col("distance").desc(), F.col("id").asc()], z, "_rank")
    flagged = top.select(*group, "id", F.lit(True).alias("_outlier"))
    side, _ = bounded_broadcast(flagged, 4_000_000)
    return assigned.join(side, [*group, "id"], "left").select(
        *assigned.columns, F.coalesce("_outlier", F.lit(False)).alias("is_outlier")
    )


def center_weights(assigned: DataFrame, centers: DataFrame, group: Sequence[str]) -> DataFrame:
    """``*group, center_id, weight``: points whose nearest center each center is.

    A center nobody chose (for instance one at the location of an earlier
    center) gets 0.
    """
    counts = assigned.groupBy(*group, "center_id").agg(F.count(F.lit(1)).alias("weight"))
    return (
        centers.select(*group, F.col("id").alias("center_id"))
        .join(counts, [*group, "center_id"], "left")
        .select(*group, "center_id", F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"))
    )


def coverage_check(assigned: DataFrame, group: Sequence[str], r: float, z: float,
                   weight: str | None = None) -> DataFrame:
    """``*group, total_weight, uncovered_weight, feasible`` for radius r.

    A point at distance exactly r is covered.
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = [
        F.sum(w).cast("bigint").alias("total_weight"),
        F.sum(F.when(F.col("distance") > F.lit(r), w).otherwise(F.lit(0))).cast("bigint").alias(
            "uncovered_weight"
        ),
    ]
    agg = assigned.groupBy(*group).agg(*aggs) if group else assigned.agg(*aggs)
    return agg.withColumn("feasible", F.col("uncovered_weight") <= F.lit(z))


def pairwise_distances(points: DataFrame, group: Sequence[str], dim: int | None = None) -> DataFrame:
    """``*group, left_id, right_id, distance`` for every pair with left_id < right_id.

    Quadratic in the group size, so callers pass small groups (such as the
    first k+z+1 points of each set).
    """
    keys = list(group) or ["_g"]
    keyed = points if group else points.withColumn("_g", F.lit(0))
    left = keyed.select(*keys, F.col("id").alias("left_id"), F.col("coords").alias("_lc"))
    right = keyed.select(*keys, F.col("id").alias("right_id"), F.col("coords").alias("_rc"))
    pairs = left.join(right, keys).where(F.col("left_id") < F.col("right_id"))
    return pairs.select(
        *group, "left_id", "right_id", distance_expr(F.col("_lc"), F.col("_rc"), dim).alias("distance")
    )


def initial_radius(points: DataFrame, group: Sequence[str], m: int, dim: int | None = None) -> DataFrame:
    """``*group, radius``: half the least distance among each group's m earliest points.

    0 when two of them share a location; null for a group with one point.
    """
    first = earliest_points(points, group, m)
    pairs = pairwise_distances(first, group, dim)
    if not group:
        return pairs.agg((F.min("distance") / 2).alias("radius"))
    least = pairs.groupBy(*group).agg((F.min("distance") / 2).alias("radius"))
    groups = first.select(*group).distinct()
    return groups.join(least, list(group), "left").select(*group, "radius")

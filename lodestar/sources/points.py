"""Point loading and validation.

Clustering operators work on a *point frame*: group columns (which set,
base or hour the point belongs to), ``id`` (a unique, ordered long that
decides every tie) and ``coords`` (``array<double>``), plus an optional
``weight``.

``valid_points`` joins the stored points with their set's dimension.  The
set table is a small dimension table, so Catalyst broadcasts it on the
strength of its file statistics; if it ever grew large the same plan falls
back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def _bad_element(x: Column) -> Column:
    return x.isNull() | ~(F.abs(x) < F.lit(_INF))


def point_problems(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """``point_id, set_id, coords, dim, reason`` for every stored point.

    ``reason`` is the first rule broken, in order ``null`` (no coords),
    ``wrong_dim`` (length differs from the set's dim, or the set is unknown)
    and ``non_finite`` (an element is null, NaN or infinite); null when the
    point is valid.
    """
    dims = point_sets.select("set_id", "dim")
    joined = points.join(dims, "set_id", "left")
    reason = (
        F.when(F.col("coords").isNull(), F.lit("null"))
        .when(F.col("dim").isNull() | (F.size("coords") != F.col("dim")), F.lit("wrong_dim"))
        .when(F.exists("coords", _bad_element), F.lit("non_finite"))
    )
    return joined.select("point_id", "set_id", "coords", "dim", reason.alias("reason"))


def invalid_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """``point_id, set_id, reason`` for every point that cannot be clustered."""
    return point_problems(points, point_sets).where(F.col("reason").isNotNull()).select(
        "point_id", "set_id", "reason"
    )


def valid_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """The point frame of all valid stored points: ``set_id, id, coords``."""
    return point_problems(points, point_sets).where(F.col("reason").isNull()).select(
        "set_id", F.col("point_id").alias("id"), "coords"
    )


def count_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """``set_id, n_rows, n_valid`` for every set of ``point_sets``."""
    per_set = point_problems(points, point_sets).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("n_valid"),
    )
    return point_sets.select("set_id").join(per_set, "set_id", "left").select(
        "set_id",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
    )


def usable_pickups(pickups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The point frame of pickups with both coordinates: ``*keep, id, coords``.

    A pickup's point is ``[lat, lon]``; (0, 0) fixes and strays are ordinary
    points.
    """
    return pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *keep, F.col("pickup_id").alias("id"), F.array("lat", "lon").alias("coords")
    )


def pickups_without_location(pickups: DataFrame) -> DataFrame:
    """Pickups that lack a coordinate and take no part in clustering."""
    return pickups.where(F.col("lat").isNull() | F.col("lon").isNull())

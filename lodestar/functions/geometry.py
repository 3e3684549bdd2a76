"""Euclidean distance as Spark column expressions.

Distances are summed one dimension at a time, left to right, and the square
root is taken last.  The NumPy kernels in ``lodestar.operators`` follow the
same order, so a distance computed in the JVM and one computed in a Python
task are bit-for-bit equal, and ties break the same way in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """L2 distance between two ``array<double>`` columns of equal length."""
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def euclidean_distance_fixed(a: Column | str, b: Column | str, dim: int) -> Column:
    """L2 distance unrolled for a known dimension.

    Plain arithmetic stays inside whole-stage code generation, unlike the
    higher-order functions of :func:`euclidean_distance`, and gives the same
    bits because the additions happen in the same order.
    """
    a, b = _col(a), _col(b)
    total = None
    for i in range(dim):
        d = a.getItem(i) - b.getItem(i)
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """L2 distance between two (lat, lon) pairs held in scalar columns."""
    d0 = lat1 - lat2
    d1 = lon1 - lon2
    return F.sqrt(d0 * d0 + d1 * d1)

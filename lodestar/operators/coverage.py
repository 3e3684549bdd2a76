"""Greedy maximum coverage: balls of one radius that together hold the most points.

Each next center is the point whose ball holds the most points that no earlier ball
holds.  Locations are packed once into areas, each with all the locations that its balls
can reach.  A task counts an area by itself and answers with its best center.  The area
that leads goes on choosing in its task until another area could have a better center.

What a ball adds can only fall as others are chosen, so an area's earlier answer is an
upper bound, and it stays exact while no new center lies within two radii of the area.
Only outdated areas whose bound still reaches the best exact answer are counted again.
The driver holds one answer for each area.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators import kernels
from lodestar.operators.neighbors import as_rows, deal_tiles, locations
from lodestar.session import store

#: Locations of one area, more or less.
AREA_ROWS = 20_000
#: Centers are compared with this much room where rounding must not hide one.
ROOM = 1 + 1e-6

AREA_SCHEMA = (
    "area int, ids array<long>, centers array<double>, center_tiles array<long>, "
    "places array<double>, place_tiles array<long>, n array<long>, dim int"
)
BEST_SCHEMA = "area int, step int, gain long, id long, coords array<double>, low array<double>, high array<double>"
SCHEMA = "rank int, id long, coords array<double>, newly_covered long, total_covered long"


class Best(NamedTuple):
    """An area's best center when ``counted`` centers had been chosen, and the area's corners."""

    area: int
    gain: int
    id: int
    coords: np.ndarray
    low: np.ndarray
    high: np.ndarray
    counted: int

    def is_exact(self, chosen: list[Best], r: float) -> bool:
        """Whether no center chosen since the count can have taken a place from this area."""
        return all(
            np.linalg.norm(np.maximum(0, np.maximum(self.low - c.coords, c.coords - self.high))) > 2 * r * ROOM
            for c in chosen[self.counted :]
        )


def _pack_areas(together: list[str]):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        tile = rows.groupby(together, sort=False).ngroup().to_numpy()
        coords, target = as_rows(rows["coords"]), rows["_is_target"].to_numpy(dtype=bool)
        yield pd.DataFrame(
            [
                {
                    "area": TaskContext.get().partitionId(),
                    "ids": rows["id"].to_numpy()[~target],
                    "centers": coords[~target].ravel(),
                    "center_tiles": tile[~target],
                    "places": coords[target].ravel(),
                    "place_tiles": tile[target],
                    "n": rows["_weight"].to_numpy()[target],
                    "dim": coords.shape[1],
                }
            ]
        )

    return pack


def _best_of_areas(r: float, chosen: list[np.ndarray], most: int = 0, rival: int = 0):
    """Each area's best center, after up to ``most`` better ones that it chooses itself.

    It chooses the first in any case, and others only if they add more than ``rival``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                if not len(row.ids):
                    continue  # places that only other areas' balls reach
                centers, places = row.centers.reshape(-1, row.dim), row.places.reshape(-1, row.dim)
                open_to = np.ones(len(places), dtype=bool)
                for center in chosen:
                    open_to &= kernels.distances_to(places, center) > r
                tiles = int(max(row.center_tiles.max(), row.place_tiles.max(initial=0))) + 1
                low, high = centers.min(axis=0), centers.max(axis=0)
                gains, again = np.zeros(len(centers), dtype=np.int64), np.ones(len(centers), dtype=bool)
                for step in range(most + 1):
                    gains[again] = kernels.ball_sums(
                        centers[again], row.center_tiles[again],
                        places[open_to], row.place_tiles[open_to], row.n[open_to], np.full(tiles, r),
                    )
                    best = np.lexsort((row.ids, -gains))[0]
                    yield pd.DataFrame([(row.area, step, gains[best], row.ids[best], centers[best], low, high)])
                    if step and gains[best] <= rival:
                        break
                    open_to &= kernels.distances_to(places, centers[best]) > r
                    again = kernels.distances_to(centers, centers[best]) <= 2 * r * ROOM

    return count


def greedy_coverage(points: DataFrame, k: int, r: float) -> DataFrame:
    """``rank, id, coords, newly_covered, total_covered``: up to ``k`` centers in choice order.

    ``points`` holds ``id, coords``.  Every point can be a center, covered or not, and the
    smallest id wins a tie.  A point at distance exactly r, which is above 0, is covered;
    points at one place count separately.  Ranks start at 1.  There are fewer than k centers
    if all points are covered earlier.  The distinct places within two radii of each other
    must fit into a task.
    """
    if k < 1 or r <= 0:
        raise ValueError("k must be at least 1 and r above 0")
    spark = points.sparkSession
    radius = F.lit(float(r)).alias("radius")
    places = store(locations(points), "locations")
    rows, together = deal_tiles(
        places.select(F.col("first_id").alias("id"), "coords", radius),
        places.select("coords", F.col("n").alias("weight"), radius),
        [],
        target_rows=2**62,
    )
    parts = max(1, places.count() // AREA_ROWS)
    areas = store(
        rows.repartitionByRange(parts, *together).mapInPandas(_pack_areas(together), AREA_SCHEMA), "coverage-areas"
    )

    chosen: list[Best] = []

    def counted(wanted: DataFrame, most: int = 0, rival: int = 0) -> list[Best]:
        count = _best_of_areas(r, [c.coords for c in chosen], most, rival)
        found = sorted(wanted.mapInPandas(count, BEST_SCHEMA).collect(), key=lambda b: (b.area, b.step))
        return [
            Best(b.area, b.gain, b.id, np.array(b.coords), np.array(b.low), np.array(b.high), len(chosen) + b.step)
            for b in found
        ]

    best = {b.area: b for b in counted(areas)}
    while len(chosen) < k and best:
        exact = [b for b in best.values() if b.is_exact(chosen, r)]
        leader = max(exact, key=lambda b: (b.gain, -b.id), default=None)
        ahead = [
            area for area, b in best.items()
            if not b.is_exact(chosen, r) and (leader is None or b.gain >= leader.gain)
        ]
        if ahead:
            best |= {b.area: b for b in counted(areas.where(F.col("area").isin(ahead)))}
        elif leader.gain == 0:
            break
        else:
            rival = max((b.gain for b in best.values() if b.area != leader.area), default=0)
            *more, best[leader.area] = counted(areas.where(F.col("area") == leader.area), k - len(chosen), rival)
            chosen += more
    total, result = 0, []
    for rank, center in enumerate(chosen, 1):
        total += center.gain
        result.append((rank, center.id, center.coords.tolist(), center.gain, total))
    return spark.createDataFrame(result, SCHEMA)

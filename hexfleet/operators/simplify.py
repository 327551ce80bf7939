"""Tracks thinned to the points that their shape needs.

A left-out point must lie close to the segment between its kept neighbours.  The
distance to a segment is greatest at a corner of the convex hull of the points left
out, so only those corners have to be remembered.  Each hour of a day is thinned by
itself; then the hours of a day, by now short, are thinned together.  The error is
checked against all points of the day, yet no step holds more than one hour of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_GRID, GridSpec
from hexfleet.functions.grid import plane_position, valid_position
from hexfleet.operators.movement import KEY, TRACK_ORDER, with_date

#: What a point is to its track.
DROPPED, CORNER, KEPT = 0, 1, 2


def _fits(x: np.ndarray, y: np.ndarray, a: int, b: int, error: float) -> bool:
    """Whether all points between ``a`` and ``b`` lie within ``error`` of the segment."""
    px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
    dx, dy = x[b] - x[a], y[b] - y[a]
    length = dx * dx + dy * dy
    at = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length > 0 else 0.0
    return not len(px) or bool(np.max((px - at * dx) ** 2 + (py - at * dy) ** 2) <= error * error)


def _first_choice(x: np.ndarray, y: np.ndarray, error: float) -> list[int]:
    """Points whose segments fit, found by doubling steps and halving them again."""
    kept, last = [0], len(x) - 1
    while kept[-1] < last:
        a, step = kept[-1], 1
        while a + 2 * step <= last and _fits(x, y, a, a + 2 * step, error):
            step *= 2
        good, bad = a + step, min(a + 2 * step, last + 1)
        while bad - good > 1:
            middle = (good + bad) // 2
            good, bad = (middle, bad) if _fits(x, y, a, middle, error) else (good, middle)
        kept.append(good)
    return kept


def _needed(x: np.ndarray, y: np.ndarray, kept: list[int], error: float) -> list[int]:
    """``kept`` without any point that could go by itself."""
    before = {b: a for a, b in zip(kept, kept[1:])}
    after = dict(zip(kept, kept[1:]))
    open_points = kept[-2:0:-1]
    waiting = set(open_points)
    while open_points:
        point = open_points.pop()
        waiting.discard(point)
        if point not in before or point not in after or not _fits(x, y, before[point], after[point], error):
            continue
        a, b = before.pop(point), after.pop(point)
        after[a], before[b] = b, a
        for other in (b, a):
            if other not in waiting and kept[0] < other < kept[-1]:
                open_points.append(other)
                waiting.add(other)
    return [kept[0], *(p for p in kept[1:] if p in before)]


def _corners(x: np.ndarray, y: np.ndarray, points: np.ndarray) -> list[int]:
    """Those of ``points`` that are corners of their convex hull."""
    if len(points) < 3:
        return points.tolist()
    ordered = points[np.lexsort((y[points], x[points]))].tolist()
    found: set[int] = set()
    for way in (ordered, ordered[::-1]):
        chain: list[int] = []
        for p in way:
            while len(chain) > 1:
                a, b = chain[-2], chain[-1]
                if (x[b] - x[a]) * (y[p] - y[a]) - (y[b] - y[a]) * (x[p] - x[a]) > 0:
                    break
                chain.pop()
            chain.append(p)
        found.update(chain)
    return sorted(found)


def point_roles(x: np.ndarray, y: np.ndarray, roles: np.ndarray | None, error: float) -> np.ndarray:
    """``DROPPED``, ``CORNER`` or ``KEPT`` for each point of a track.

    ``roles`` gives those of an earlier pass, whose kept points are thinned further.
    """
    kept = _first_choice(x, y, error) if roles is None else np.flatnonzero(roles == KEPT).tolist()
    kept = _needed(x, y, kept, error)
    result = np.full(len(x), DROPPED, dtype=np.int8)
    for a, b in zip(kept, kept[1:]):
        result[_corners(x, y, np.arange(a + 1, b))] = CORNER
    result[kept] = KEPT
    return result


def simplify_trajectories(pings: DataFrame, error_m: float = 50.0, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Each truck-day's track with as few points as keep all others within ``error_m`` metres.

    No kept point but the first and last could be left out by itself.  Pings without
    a valid position are ignored, and so are days with fewer than two others.
    """

    @F.pandas_udf("array<tinyint>")
    def first_roles(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([point_roles(x, y, None, error_m) for x, y in zip(xs, ys)])

    @F.pandas_udf("array<tinyint>")
    def last_roles(xs: pd.Series, ys: pd.Series, roles: pd.Series) -> pd.Series:
        return pd.Series([point_roles(x, y, r, error_m) for x, y, r in zip(xs, ys, roles)])

    def with_roles(tracks: DataFrame, roles, least: int) -> DataFrame:
        chosen = F.transform("points", lambda p, i: F.struct(*[p[c].alias(c) for c in [*TRACK_ORDER, "x", "y"]], F.get("roles", i).alias("role")))
        return tracks.withColumn("roles", roles).withColumn("points", F.filter(chosen, lambda p: p["role"] >= least))

    x, y = plane_position("latitude", "longitude", grid)
    hours = (
        with_date(pings)
        .where(valid_position(F.col("latitude"), F.col("longitude")))
        .groupBy(*KEY, F.hour("timestamp").alias("hour"))
        .agg(F.sort_array(F.collect_list(F.struct(*TRACK_ORDER, x.alias("x"), y.alias("y")))).alias("points"))
        .withColumn("n_input", F.size("points"))
    )
    days = (
        with_roles(hours, first_roles("points.x", "points.y"), CORNER)
        .groupBy(*KEY)
        .agg(F.sum("n_input").cast("int").alias("n_input"), F.sort_array(F.collect_list(F.struct("hour", "points"))).alias("hours"))
        .where(F.col("n_input") >= 2)
        .select(*KEY, "n_input", F.flatten("hours.points").alias("points"))
    )
    thinned = with_roles(days, last_roles("points.x", "points.y", "points.role"), KEPT)
    points = F.transform("points", lambda p: F.struct(*[p[c].alias(c) for c in TRACK_ORDER]))
    return thinned.select(*KEY, "n_input", F.size("points").alias("n_points"), points.alias("points"))

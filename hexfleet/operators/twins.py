"""Truck-days of different trucks that drove the same route.

A route is the set of grid cells that a truck visits in a day.  Days with exactly
the same cells are put together first, so that a common route, such as a day spent
in the depot, counts once however many trucks share it.  Routes that are still
without a twin meet similar ones through bands of MinHash values.  In each band
they are first compared with two routes of different trucks only, which settles
most members of a large group; the others then meet the whole band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_GRID, GridSpec
from hexfleet.operators.enrich import assign_cells
from hexfleet.operators.movement import KEY, with_date
from hexfleet.sources.store import checkpointed

#: With five values a band and twenty bands, two routes that share 80% of their cells
#: miss each other about once in 2,800 cases, and more similar ones less often.
BANDS = 20
VALUES_PER_BAND = 5


def _bands(cells: str) -> Column:
    """One hash for each band, of the least hashes of all cells under its hash functions."""
    return F.expr(
        f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, transform(sequence(0, {VALUES_PER_BAND - 1}),"
        f" v -> array_min(transform({cells}, c -> xxhash64(c, b, v))))))"
    )


def _other_truck(first: Column, last: Column, truck: Column) -> Column:
    """Whichever of two truck-days belongs to another truck; null if none does."""
    return F.when(first["truck_id"] != truck, first).when(last["truck_id"] != truck, last)


def _similar(pairs: DataFrame, routes: DataFrame, least_percent: int) -> DataFrame:
    """The most similar route of another truck for each ``day`` in ``pairs`` (day, other), as
    (day, best), where any reaches the similarity."""
    cells = routes.select(F.col("first").alias("day"), "cells")
    others = routes.select(
        F.col("first").alias("other"), F.col("last").alias("other_last"), F.col("cells").alias("other_cells")
    )
    twin = _other_truck(F.col("other"), F.col("other_last"), F.col("day")["truck_id"])
    either = F.size("cells") + F.size("other_cells") - F.col("shared")
    return (
        pairs.distinct()
        .join(others, "other")
        .withColumn("twin", twin)
        .where(F.col("twin").isNotNull())
        .join(cells, "day")
        .withColumn("shared", F.size(F.array_intersect("cells", "other_cells")))
        .where(F.lit(100) * F.col("shared") >= F.lit(least_percent) * either)
        .groupBy("day")
        .agg(F.max(F.struct((F.col("shared") / either).alias("similarity"), "twin")).alias("best"))
    )


def same_route_days(pings: DataFrame, least_percent: int = 80, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """For each truck-day, a day of another truck with the same route, if there is one.

    Routes are the same when the cells in both are at least ``least_percent`` of those
    in either.  Pings without a valid position are ignored, and so are days without
    any other.  A twin named is always right; for about one in 2,800 truck-days at
    most, one that exists is not found.
    """
    days = checkpointed(
        assign_cells(with_date(pings), grid)
        .where(F.col("cell").isNotNull())
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    )
    day = F.struct(*KEY)
    routes = checkpointed(days.groupBy("cells").agg(F.min(day).alias("first"), F.max(day).alias("last")))
    alone = F.col("first")["truck_id"] == F.col("last")["truck_id"]
    banded = checkpointed(
        routes.select("first", "last", F.size("cells").alias("n"), alone.alias("alone"), F.explode(_bands("cells")).alias("band"))
    )
    searching = banded.where("alone").select("band", F.col("first").alias("day"), F.col("n").alias("day_n"))

    ends = banded.groupBy("band").agg(F.min("first").alias("low"), F.max("first").alias("high"))
    near = (
        searching.join(ends, "band")
        .select("day", F.explode(F.array("low", "high")).alias("other"))
        .where(F.col("day") != F.col("other"))
    )
    settled = checkpointed(_similar(near, routes, least_percent))
    size_fits = (F.lit(100) * F.least("n", "day_n")) >= (F.lit(least_percent) * F.greatest("n", "day_n"))
    rest = (
        searching.join(settled, "day", "left_anti")
        .join(banded, "band")
        .where(size_fits & ((F.col("first")["truck_id"] != F.col("day")["truck_id"]) | ~F.col("alone")))
        .select("day", F.col("first").alias("other"))
        .where(F.col("day") != F.col("other"))
    )
    found = settled.unionByName(_similar(rest, routes, least_percent))

    twins = routes.join(found.withColumnRenamed("day", "first"), "first", "left")
    same = _other_truck(F.col("first"), F.col("last"), F.col("truck_id"))
    return (
        days.join(twins, "cells")
        .withColumn("same", same)
        .withColumn("twin", F.coalesce("same", "best.twin"))
        .select(
            *KEY,
            F.size("cells").cast("long").alias("cells"),
            F.col("twin.truck_id").alias("twin_truck_id"),
            F.col("twin.date").alias("twin_date"),
            F.when(F.col("same").isNotNull(), F.lit(1.0)).otherwise(F.col("best.similarity")).alias("similarity"),
        )
    )

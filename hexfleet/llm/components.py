"""Connected components of links that don't fit into one task.

Links are turned into stars around the least id of each component.  Every round has
two steps: each id points its larger neighbours to the least id it knows, then its
smaller ones and itself.  Both keep what is connected, and the rounds end once
nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its least id."""
    stars = stored(_pointers(links.select("a", "b")))
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if state == before:
            lowest = stars.select(F.col("low").alias("id")).distinct()
            return stars.select("id", F.col("low").alias("component")).union(lowest.select("id", F.col("id").alias("component")))
        before = state
        stars = stored(_to_smaller(_to_larger(stars)))


def _pointers(links: DataFrame) -> DataFrame:
    """Each link once, as (id, low) with low < id."""
    return links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).filter("low < id").distinct()


def _to_larger(pointers: DataFrame) -> DataFrame:
    """Every id points its larger neighbours to the least id among its neighbours and itself."""
    least = pointers.groupBy("id").agg(F.min("low").alias("least"))
    larger = pointers.select(F.col("low").alias("id"), F.col("id").alias("neighbour"))
    found = larger.join(least, "id", "left").select(F.col("neighbour").alias("a"), F.coalesce("least", "id").alias("b"))
    return _pointers(found)


def _to_smaller(pointers: DataFrame) -> DataFrame:
    """Every id points its smaller neighbours and itself to the least of them."""
    least = pointers.groupBy("id").agg(F.min("low").alias("least"))
    found = pointers.join(least, "id").select(F.col("low").alias("a"), F.col("least").alias("b"))
    return _pointers(found.union(least.select(F.col("id").alias("a"), F.col("least").alias("b"))))

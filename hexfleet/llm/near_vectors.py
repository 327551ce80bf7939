"""Near duplicates among embeddings by spherical-cap filters.

Each vector is decoded to all caps of a random product code that hold it
(``hexfleet.llm.caps``).  Vectors in a common cap are candidates, and exact cosines
decide.

A large group of near copies would make a candidate of each of its pairs.  Vectors
within half the greatest angle of one centre are all near copies of each other, so
they first gather in a ball.  Balls are then compared by their centres and radii, and
only where those leave it open are members compared, in slices of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.caps import ProductCode, codewords_for
from hexfleet.llm.components import connected_components
from hexfleet.llm.rows import stored

SIMILARITY = 0.93
#: Angles are compared with this slack; what it leaves open is decided by exact cosines.
SLACK = 1e-7
#: Caps with fewer vectors don't propose a centre; so few vectors are compared one by one.
CROWD = 8
#: Copies of values that many rows may look up, so that the rows spread over as many tasks.
COPIES = 8
MEMBERS_PER_SLICE = 1_000
VECTORS_AT_ONCE = 200


def _copy_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(COPIES)).cast("int").alias("copy")


def _copied(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))


def _cosine(one: str, two: str) -> Column:
    products = F.zip_with(one, two, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _angle(cosine: Column) -> Column:
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))


def _rows(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector, one, two) of every row; the hashes stand for label and vector, and are
    null for rows that link with nothing."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), parts.alias("vector"))
    one, two = F.xxhash64("label", "vector"), F.xxhash64(F.reverse("vector"), "label")
    return rows.select("*", F.when(usable, one).alias("one"), F.when(usable, two).alias("two"))


def decoded(rows: DataFrame, codewords: int) -> DataFrame:
    """(node, one, two, id, copies, label, unit, caps): each distinct vector once."""
    found = rows.filter("one IS NOT NULL").groupBy("one", "two")
    distinct = found.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    kept = ["node", "one", "two", "id", "copies", "label"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                units, caps = [None] * part.num_rows, [None] * part.num_rows
                given = [x.values.to_numpy() for x in part["vector"]]
                widths = np.array([len(x) for x in given])
                for width in np.unique(widths).tolist():
                    places = np.flatnonzero(widths == width)
                    matrix = np.array([given[i] / np.abs(given[i]).max() for i in places])
                    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                    if width not in codes:
                        codes[width] = ProductCode(width, codewords)
                    for i, unit, own in zip(places.tolist(), matrix, codes[width].decode(matrix)):
                        units[i], caps[i] = unit, own
                columns = [pa.array(units, pa.list_(pa.float64())), pa.array(caps, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], names=[*kept, "unit", "caps"])

    schema = "node BIGINT, one BIGINT, two BIGINT, id BIGINT, copies BIGINT, label STRING, unit ARRAY<DOUBLE>, caps ARRAY<BIGINT>"
    return distinct.withColumn("node", F.monotonically_increasing_id()).select(*kept, "vector").mapInArrow(decode, schema)


def gathered(nodes: DataFrame, similarity: float) -> DataFrame:
    """(node, ball, turn): the centre that each vector gathers at and its angle to it.

    The centre is the vector of least hash among all that share a crowded cap with this
    one.  If that is too far away, the vector is a ball of its own.
    """
    caps = nodes.select("node", "label", F.explode("caps").alias("cap"))
    first = F.min(F.struct(F.xxhash64("node").alias("order"), F.col("node").alias("centre")))
    crowded = caps.groupBy("label", "cap").agg(F.count("*").alias("held"), first.alias("first")).filter(F.col("held") >= CROWD)
    met = caps.select("*", _copy_of("node")).join(_copied(crowded), ["label", "cap", "copy"])
    chosen = met.groupBy("node").agg(F.min("first").alias("first")).select("node", "first.centre", _copy_of("node"))
    centres = nodes.select(F.col("node").alias("centre"), F.col("unit").alias("middle")).join(chosen.select("centre").distinct(), "centre")
    near = chosen.join(_copied(centres), ["centre", "copy"]).join(nodes.select("node", "unit"), "node")
    near = near.select("node", "centre", _angle(_cosine("unit", "middle")).alias("turn")).filter(F.col("turn") <= math.acos(similarity) / 2 - SLACK)
    return nodes.select("node").join(near, "node", "left").select("node", F.coalesce("centre", "node").alias("ball"), F.coalesce("turn", F.lit(0.0)).alias("turn"))


def compared_balls(nodes: DataFrame, members: DataFrame, balls: DataFrame, similarity: float) -> DataFrame:
    """(a, b, linked) for balls that share a cap: true if all their members are near copies of
    each other, null if only some may be."""
    caps = nodes.select("node", "label", F.explode("caps").alias("cap")).join(members.select("node", "ball"), "node")
    caps = caps.select("label", "cap", "ball").distinct()
    pairs = caps.withColumnRenamed("ball", "a").join(caps.withColumnRenamed("ball", "b"), ["label", "cap"]).filter("a < b").select("a", "b").distinct()
    middles = balls.join(nodes.select(F.col("node").alias("ball"), "unit"), "ball")
    for side in ("a", "b"):
        pairs = pairs.join(middles.select(F.col("ball").alias(side), F.col("unit").alias(f"unit_{side}"), F.col("radius").alias(f"radius_{side}")), side)
    cosine, reach = F.col("cosine"), F.col("radius_a") + F.col("radius_b")
    gap, most = _angle(cosine), math.acos(similarity)
    linked = (
        F.when(reach == 0, cosine >= similarity)
        .when(gap + reach <= most - SLACK, F.lit(True))
        .when(gap - reach > most + SLACK, F.lit(False))
    )
    found = pairs.withColumn("cosine", _cosine("unit_a", "unit_b")).select("a", "b", linked.alias("linked"))
    return found.filter("linked IS NULL OR linked")


def compared_members(nodes: DataFrame, members: DataFrame, open_pairs: DataFrame, similarity: float) -> DataFrame:
    """(a, b, node, links): how many rows of the other ball each member is a near copy of."""
    sizes = members.groupBy("ball").agg(F.ceil(F.count("*") / MEMBERS_PER_SLICE).cast("int").alias("slices"))
    sliced = members.join(sizes, "ball").join(nodes.select("node", "unit", "copies"), "node")
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    keys = ["a", "slice_a", "b", "slice_b"]
    tasks = open_pairs.select("a", "b")
    for side in ("a", "b"):
        of_side = sizes.select(F.col("ball").alias(side), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias(f"slice_{side}"))
        tasks = tasks.join(of_side, side)

    def side_of(side: str) -> DataFrame:
        own = sliced.select(F.col("ball").alias(side), F.col("slice").alias(f"slice_{side}"), "node", "unit", "copies")
        columns = [*keys, "node", "unit", "copies"]
        # New names keep the two sides apart, which come from the same tables.
        return tasks.join(own, [side, f"slice_{side}"]).select(*columns).toDF(*columns)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        one, two = (np.array(t["unit"].to_pylist()).reshape(t.num_rows, -1) for t in (left, right))
        near = one @ two.T >= similarity if left.num_rows and right.num_rows else np.zeros((left.num_rows, right.num_rows), bool)
        links = np.concatenate([near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near]).astype(np.int64)
        sides = pa.concat_tables([t.select(["a", "b", "node"]) for t in (left, right)])
        return sides.append_column("links", pa.array(links)).filter(pa.array(links > 0))

    return side_of("a").groupBy(*keys).cogroup(side_of("b").groupBy(*keys)).applyInArrow(compare, "a BIGINT, b BIGINT, node BIGINT, links BIGINT")


def link_near_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """Near copies of every vector among those of its label, from a cosine of ``similarity`` on.

    Returns one row for each of ``vectors``: the key, n_links (rows linked with it
    directly), component_id (the least key that links lead to, its own included) and
    kept, true for the row that gives its component its name.  Links are exact; a pair
    of exactly the least similarity is missed about once in a hundred times.  Vectors
    that are null, empty or zero, hold null or non-finite components or have no label
    link with nothing, and vectors of different widths don't link.  Repeated rows are
    copies of each other.  Rows without a key count as linked; they name no component.
    """
    rows = _rows(vectors, key, vector, label)
    nodes = stored(decoded(rows, codewords_for(rows.count())))
    members = stored(gathered(nodes, similarity))
    sizes = members.join(nodes.select("node", "id", "copies"), "node")
    balls = stored(sizes.groupBy("ball").agg(F.sum("copies").alias("size"), F.max("turn").alias("radius"), F.min("id").alias("least")))
    pairs = stored(compared_balls(nodes, members, balls, similarity))
    open_pairs = pairs.filter("linked IS NULL")
    some = stored(compared_members(nodes, members, open_pairs, similarity))

    whole = pairs.filter("linked").select("a", "b")
    sides = whole.select(F.col("a").alias("ball"), F.col("b").alias("other")).union(whole.select("b", "a"))
    by_ball = sides.join(balls.select(F.col("ball").alias("other"), "size"), "other").groupBy("ball").agg(F.sum("size").alias("by_ball"))
    by_node = some.groupBy("node").agg(F.sum("links").alias("by_node"))

    found = connected_components(whole.union(some.select("a", "b").distinct())).withColumnRenamed("id", "ball")
    placed = balls.join(found, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "component").join(by_ball, "ball", "left").select("ball", "component_id", (F.col("size") - 1 + F.coalesce("by_ball", F.lit(0))).alias("n"))

    linked = members.select("node", "ball").join(placed, "ball").join(by_node, "node", "left").join(nodes.select("node", "one", "two"), "node")
    linked = linked.select("one", "two", "component_id", (F.col("n") + F.coalesce("by_node", F.lit(0))).alias("n_links"))
    result = rows.select("id", "one", "two", _copy_of("id")).join(_copied(linked), ["one", "two", "copy"], "left")
    component = F.when(F.col("one").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id"))
    )

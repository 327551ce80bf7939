"""Near copies by a grouped prefix join on sets of word shingles.

Two texts link when their sets of five-word shingles have a Jaccard similarity of
at least 0.75.  Sets that similar share a shingle within a short prefix, if all
are sorted alike, rarest shingles first.  Documents with equal sets, and then
sets of one size with identical prefixes, collapse into groups; pairs of groups
that share a prefix shingle are found first and only then expanded to their
members, whose sets are compared exactly.  The place of the shared shingle in both
sets bounds what they can have in common, and so do short sketches of whole sets, so
texts that share a passage without being near copies hardly ever form a pair.

Only what links a document to others matters for its component, so the pairs are
checked in two phases.  Neighbours in each shingle's list come first; they join
most copies of a text.  Then every remaining pair that could still connect two
components is checked, so no link between them is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hexfleet.llm.blocks import among, flat, held_twice, in_blocks, own_id, shared_signatures
from hexfleet.llm.components import connected_components
from hexfleet.llm.rows import stored
from hexfleet.llm.shingles import SIMILARITY, shingle_set

PART, WHOLE = SIMILARITY
#: Sets that each set is compared with first in every list; the rest follows where it can still connect something.
NEIGHBOURS = 3
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 4


def _least_shared(size: int, part: int = PART, whole: int = WHOLE) -> int:
    return -(-part * size // whole)


def _sent(shingles: np.ndarray) -> np.ndarray:
    """The shingles of least hash that show whether a set can have a near copy.

    It shares 75% of its shingles with that copy, so of its first 25% and another
    eighth it shares at least three quarters of an eighth.
    """
    n = len(shingles)
    return shingles[: n - _least_shared(n) + -(-n // 8)]


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, n_shingles, digest, shingles) of every row; shingles is null where no other
    document shares enough of them to be a near copy."""
    blocks = in_blocks(docs, key, text)
    shared = shared_signatures(blocks, lambda value: _sent(shingle_set(value)))

    def keep(block: pa.Table, back: pa.Table) -> pa.Table:
        sets = [shingle_set(value.as_py()) for value in block["text"]]
        sent = [_sent(s) for s in sets]
        known = np.union1d(flat(back, "signatures"), held_twice(sent))
        linkable = [
            len(s) > 0 and np.count_nonzero(among(p, known)) >= max(1, _least_shared(len(s), PART, 8 * WHOLE)) for s, p in zip(sets, sent)
        ]
        return pa.table(
            {
                "id": block["id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                "shingles": pa.array([s.view(np.int64) if ok else None for s, ok in zip(sets, linkable)], pa.list_(pa.int64())),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(shared.groupBy("block"))
        .applyInArrow(keep, "id BIGINT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>")
    )


def _can_match(n: Column, rest: Column, other_n: Column, other_rest: Column) -> Column:
    """Whether sets of these sizes can be near copies if the first shingle that they share
    is followed by so few others; ``rest`` counts it as well."""
    return F.least(rest, other_rest) * (WHOLE + PART) >= (n + other_n) * PART


def _can_match_larger() -> Column:
    """Whether a set can be a near copy of one no smaller, if they share nothing before this shingle."""
    return _can_match(F.col("n"), F.col("rest"), F.col("n"), F.col("rest"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are near copies."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    similar = shared * WHOLE >= (F.size("one") + F.size("two") - shared) * PART
    return pairs.join(one, "a").join(two, "b").filter(similar).select("a", "b")


def grouped_prefixes(sets: DataFrame) -> DataFrame:
    """(id, n, grp, shingle, rest): the prefix of every set, one row for each shingle in it.

    Shingles are sorted by the number of sets that hold them.  Those of one set
    only come first and can't match, so they are counted but not kept.
    ``grp`` is the least id of the sets with this size and prefix; ``rest`` counts
    the set's shingles from this one on.
    """
    every = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    holders = every.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = every.join(holders, "shingle").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
    length = F.col("n") - F.ceil(F.col("n") * PART / WHOLE) + 1 - (F.col("n") - F.size("ranked"))
    prefix = F.slice("ranked.shingle", F.lit(1), F.greatest(F.lit(0), length).cast("int"))
    prefixes = ranked.select("id", "n", F.size("ranked").alias("held"), prefix.alias("prefix")).filter(F.size("prefix") > 0)
    groups = prefixes.groupBy("n", "prefix").agg(F.min("id").alias("grp"))
    listed = prefixes.join(groups, ["n", "prefix"]).select("id", "n", "grp", "held", F.posexplode("prefix").alias("place", "shingle"))
    return listed.select("id", "n", "grp", "shingle", (F.col("held") - F.col("place")).alias("rest"))


def _components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) of every set; one without links is a component of its own."""
    found = connected_components(links)
    return sets.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _split_lists(prefixes: DataFrame, placed: DataFrame) -> DataFrame:
    """(shingle, id, n, rest, grp, component) of the shingles whose sets lie in several components;
    the others have nothing left to connect."""
    lists = prefixes.select("shingle", "rest", "id").join(placed, "id")
    split = lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return lists.join(split.select("shingle"), "shingle")


def _neighbours(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) that can match, at most ``NEIGHBOURS`` apart in a shingle's list.

    All lists have the same order, so copies of one text are neighbours in each of their
    lists, and a set meets few others however many shingles it shares with them.
    """
    nearby = Window.partitionBy("shingle").orderBy(F.xxhash64("id"), "id").rowsBetween(-NEIGHBOURS, -1)
    met = lists.filter(_can_match_larger()).withColumn("before", F.collect_list(F.struct("id", "n", "rest")).over(nearby))
    fit = F.filter("before", lambda x: _can_match(F.col("n"), F.col("rest"), x["n"], x["rest"]))
    pairs = met.select("id", F.explode(fit.getField("id")).alias("before"))
    return pairs.select(F.least("before", "id").alias("a"), F.greatest("before", "id").alias("b")).distinct()


def _sketches(sets: DataFrame) -> DataFrame:
    """(id, bits_0, ...) of every set: each shingle flips one of the bits.

    Sketches differ in no more bits than the sets do in shingles.
    """
    every = sets.select("id", F.explode("shingles").alias("shingle"))
    flipped = "bit_xor(if((shiftright(shingle, 6) & {last}) = {i}, shiftleft(1L, int(shingle & 63)), 0L))"
    return every.groupBy("id").agg(*(F.expr(flipped.format(i=i, last=SKETCH_WORDS - 1)).alias(f"bits_{i}") for i in range(SKETCH_WORDS)))


def _common_bits(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """(grp, component, all_0, any_0, ...): bits that all, and that any, of a group's sets in a component have."""
    bits = [f(f"bits_{i}").alias(f"{name}_{i}") for i in range(SKETCH_WORDS) for name, f in (("all", F.bit_and), ("any", F.bit_or))]
    return placed.join(_sketches(sets), "id").groupBy("grp", "component").agg(*bits)


def _can_share_enough() -> Column:
    """Whether the sketches of two groups leave room for near copies among their sets."""
    differ = " + ".join(f"bit_count((all_{i} & ~other_any_{i}) | (other_all_{i} & ~any_{i}))" for i in range(SKETCH_WORDS))
    return F.expr(f"({differ}) * {WHOLE + PART} <= (n + other_n) * {WHOLE - PART}")


def pairs_apart(prefixes: DataFrame, placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of groups in different components (grp, component, other_grp, other_component)
    whose sets can be near copies."""
    units = _split_lists(prefixes, placed).select("shingle", "n", "rest", "grp", "component").distinct()
    units = units.join(_common_bits(placed, sets), ["grp", "component"])
    other = units.select("shingle", *(F.col(c).alias(f"other_{c}") for c in units.columns if c != "shingle"))
    larger = (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("component") < F.col("other_component")))
    apart = larger & (F.col("component") != F.col("other_component"))
    fit = apart & _can_match(*(F.col(c) for c in ("n", "rest", "other_n", "other_rest"))) & _can_share_enough()
    pairs = units.filter(_can_match_larger()).join(other, "shingle").filter(fit)
    return pairs.select("grp", "component", "other_grp", "other_component").distinct()


def near_copy_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between distinct sets (id, shingles) that give all their components."""
    prefixes = stored(grouped_prefixes(sets))
    members = prefixes.select("id", "n", "grp").distinct()
    links = stored(verified(_neighbours(prefixes), sets))
    placed = stored(members.join(_components(sets, links), "id"))

    pairs = pairs_apart(prefixes, placed, sets)
    one = placed.select("grp", "component", F.col("id").alias("a"))
    two = placed.select(F.col("grp").alias("other_grp"), F.col("component").alias("other_component"), F.col("id").alias("b"))
    rest = pairs.join(one, ["grp", "component"]).join(two, ["other_grp", "other_component"]).select("a", "b")
    return links.union(verified(rest, sets))


def link_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of near copies that every row of ``docs`` belongs to.

    Returns the key, n_shingles (distinct five-word shingles after lower-casing A to
    Z; a shorter text is one shingle) and component_id, the least key that links
    lead to, its own included.  Texts that are null or without words have no
    shingles and link with nothing.  Rows that share a key are one document with
    several texts; rows without a key come last and have a null component_id
    unless they link with a document that has one.
    """
    found = stored(shingle_sets(docs, key, text))
    linkable = found.filter(F.col("shingles").isNotNull())
    sets = stored(linkable.groupBy("digest").agg(F.min("id").alias("id"), F.any_value("shingles").alias("shingles")))
    components = _components(sets, near_copy_links(sets))
    placed = sets.select("digest", "id").join(components, "id").select("digest", "component")
    least = F.coalesce("component", "id")
    return found.select("id", "n_shingles", "digest").join(placed, "digest", "left").select(
        own_id().alias(key), "n_shingles", F.when(least != (1 << 63) - 1, least).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component of near copies, that of least key.

    Rows that share a key stay or go together; columns are unchanged.
    """
    later = link_near_copies(docs, key, text).filter(F.col("component_id") < F.col(key)).select(key).distinct()
    return docs.join(later, key, "left_anti").select(*docs.columns)

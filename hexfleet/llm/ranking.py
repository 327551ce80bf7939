"""Ranked lexical search with the Best Position Algorithm.

Every block of documents keeps one impact list per term: the documents that hold
it, highest impact first.  An item reads the lists of its terms side by side.  For
each document that it meets, it looks up the document's place in all other lists,
so the documents seen fill a list from its top without gaps down to its best
position.  No unseen document can score more than the impacts at the best positions
together; the search ends once that is strictly below the kth best score.

Impacts are whole numbers, so scores don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexfleet.llm.rows import stored

#: Letters, digits and everything beyond ASCII make up terms; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms, with repeats, of the documents that lie in one block on average.
TERMS_PER_BLOCK = 2_000_000
ITEMS_PER_GROUP = 500
#: Distinct terms that a task counts before it passes them on.
TERMS_AT_ONCE = 200_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; a null text has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, text: str) -> DataFrame:
    """(term, docs, terms): the number of documents that hold each term.

    The null term stands for all: the documents with at least one term, and their
    terms with repeats.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = {}
        filled = total = 0

        def counted() -> pa.RecordBatch:
            names = pa.array([None, *found], pa.binary()).cast(pa.string())
            sizes = pa.array([0] * (1 + len(found)), pa.int64()) if not total else pa.array([total, *[0] * len(found)], pa.int64())
            return pa.RecordBatch.from_arrays([names, pa.array([filled, *found.values()], pa.int64()), sizes], names=["term", "docs", "terms"])

        for batch in batches:
            for value in batch.column(0):
                own = terms(value.as_py())
                filled, total = filled + bool(own), total + len(own)
                for term in set(own):
                    found[term] = found.get(term, 0) + 1
                if len(found) > TERMS_AT_ONCE:
                    yield counted()
                    found, filled, total = {}, 0, 0
        yield counted()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "term STRING, docs BIGINT, terms BIGINT")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))


def weighted_items(items: DataFrame, key: str, text: str, counts: DataFrame, filled: int) -> DataFrame:
    """(item, terms, weights) of every item that shares a term with some document.

    A term that an item repeats counts as often as it occurs there.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t.decode() for t in terms(value.as_py())] for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["item", "terms"])

    given = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    schema = given.select("item", F.lit(None).cast("array<string>").alias("terms")).schema
    used = given.mapInArrow(split, schema).select("item", F.explode("terms").alias("term")).groupBy("item", "term").agg(F.count("*").alias("times"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * filled + 2) / (2.0 * F.col("docs") + 1)))
    weighted = used.join(counts, "term").withColumn("weight", rarity * F.col("times")).filter("weight > 0")
    return weighted.groupBy("item").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))


class ImpactLists:
    """The impact lists of one block of documents, for the terms that items ask for."""

    def __init__(self, ids: np.ndarray, texts: Iterator[str | None], wanted: dict[bytes, int], filled: int, total: int):
        self.ids = ids
        documents, used, impacts = [], [], []
        for number, text in enumerate(texts):
            own = terms(text)
            known = np.fromiter(map(wanted.get, own, repeat(-1)), np.int64, len(own))
            term, times = np.unique(known[known >= 0], return_counts=True)
            size = 25 + 75 * len(own) * filled // max(1, total)
            documents.append(np.full(len(term), number))
            used.append(term)
            impacts.append(1_000_000_000 * times // (1000 * times + 8 * size))
        empty = [np.empty(0, np.int64)]
        documents, used, impacts = (np.concatenate(empty + x) for x in (documents, used, impacts))
        # Postings by list, highest impact first; ``row_*`` are the same postings by document.
        order = np.lexsort((documents, -impacts, used))
        self.document, self.impact = documents[order], impacts[order]
        self.list_at = np.searchsorted(used[order], np.arange(len(wanted) + 1))
        self.row_place = np.empty(len(order), np.int64)
        self.row_place[order] = np.arange(len(order))
        self.row_term = used
        self.row_at = np.searchsorted(documents, np.arange(len(ids) + 1))

    def best(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents for the terms ``query``, ties to the smaller id."""
        held = self.list_at[query + 1] > self.list_at[query]
        query, weights = query[held], weights[held]
        first, sizes = self.list_at[query], self.list_at[query + 1] - self.list_at[query]
        weight_of = np.zeros(len(self.list_at), np.int64)
        weight_of[query] = weights
        seen = np.zeros(len(self.document) + 1, bool)
        met = np.zeros(len(self.ids), bool)
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        position = np.zeros(len(query), np.int64)
        read, depth = 0, k
        while read < sizes.max(initial=0):
            places = [np.arange(a + min(read, n), a + min(depth, n)) for a, n in zip(first.tolist(), sizes.tolist())]
            fresh = np.unique(self.document[np.concatenate(places)])
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            starts, lengths = self.row_at[fresh], self.row_at[fresh + 1] - self.row_at[fresh]
            ends = np.cumsum(lengths)
            row = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
            place = self.row_place[row]
            gained = weight_of[self.row_term[row]] * self.impact[place]
            seen[place] = True
            best = np.concatenate([best, fresh])
            scores = np.concatenate([scores, np.add.reduceat(gained, ends - lengths) if len(fresh) else fresh])
            keep = np.lexsort((self.ids[best], -scores))[:k]
            best, scores = best[keep], scores[keep]
            position = np.array([_first_gap(seen, a + p, a + n) - a for a, p, n in zip(first.tolist(), position.tolist(), sizes.tolist())])
            open_lists = position < sizes
            # Where a list isn't read to its end, the next unseen impact is no higher than the one at its best position.
            bound = int((weights * self.impact[first + np.minimum(position, sizes - 1)])[open_lists].sum())
            if len(best) == k and bound < scores[-1]:
                break
            read, depth = depth, 2 * depth
        return self.ids[best[scores > 0]], scores[scores > 0]


def _first_gap(seen: np.ndarray, start: int, stop: int) -> int:
    """The first place from ``start`` on that isn't seen, or ``stop``."""
    width = 64
    while start < stop:
        gap = int(np.argmin(seen[start : min(stop, start + width)]))
        if not seen[start + gap]:
            return start + gap
        start, width = start + width, 4 * width
    return stop


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best.

    A term's weight is its rarity, floor(1000 ln((2N+2) / (2df+1))); its impact in a
    document grows with its occurrences and falls with the document's length, as in
    BM25.  Returns the item's key, rank (from 1), the document's key and score, for
    scores above 0, ties to the smaller document key.  Items and documents that are
    null, empty or without terms find nothing, and neither do rows without a key.
    Rows that share a document key are documents of their own; items that share a
    key and have different texts are asked as one.
    """
    counts = stored(term_counts(docs, text))
    total = counts.filter("term IS NULL").first()
    filled, length = (total["docs"], total["terms"]) if total else (0, 0)
    asked = weighted_items(items.filter(F.col(item).isNotNull()), item, item_text, counts.filter("term IS NOT NULL"), filled)
    blocks = max(1, -(-length // TERMS_PER_BLOCK))
    groups = max(1, -(-items.count() // ITEMS_PER_GROUP))
    item_type = asked.schema["item"].dataType.simpleString()

    def dealt(rows: DataFrame, row_key: str, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64(row_key), F.lit(parts)).cast("int")).withColumn(other, everywhere)

    documents = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    left = dealt(documents, "id", "block", blocks, "items", groups).groupBy("block", "items")
    right = dealt(asked, "item", "items", groups, "block", blocks).groupBy("block", "items")

    def find(block: pa.Table, group: pa.Table) -> pa.Table:
        wanted: dict[bytes, int] = {}
        queries = [
            np.array([wanted.setdefault(t.encode(), len(wanted)) for t in own], np.int64) for own in group["terms"].to_pylist()
        ]
        lists = ImpactLists(block["id"].to_numpy(), (t.as_py() for t in block["text"]), wanted, filled, length)
        found = [lists.best(query, np.array(w, np.int64), k) for query, w in zip(queries, group["weights"].to_pylist())]
        which = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        none = [np.empty(0, np.int64)]
        ids, scores = (np.concatenate(none + [f[i] for f in found]) for i in (0, 1))
        return pa.table({"item": group["item"].take(pa.array(which, pa.int64())), "id": ids, "score": scores})

    best = left.cogroup(right).applyInArrow(find, f"item {item_type}, id BIGINT, score BIGINT")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")

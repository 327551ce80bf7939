"""Benchmark decontamination by SimHash over item-sized windows.

A document leaks a benchmark item if some window of as many words is nearly the
item; a text shorter than the item is one window as a whole.  Windows get SimHash
fingerprints.  An index over blocks of the fingerprint's bits finds every item
within the Hamming radius, because a fingerprint that differs in no more bits than
there are blocks less one agrees in a whole block.  The weighted similarity of the
shingles then decides.  An item too short for a shingle is found where exactly its
words stand.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.blocks import among
from hexfleet.llm.rows import add_from_text
from hexfleet.llm.shingles import SHINGLE, SIMILARITY, run_hashes, word_hashes

#: Fingerprints at the least similarity differ in 11 of 64 bits on average, with a
#: deviation of 3; the radius leaves out fewer than one in 10,000.
RADIUS = 23
BLOCKS = np.array_split(np.arange(64), RADIUS + 1)
FILTER_BITS = 22
#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 32_000_000
LEAK = "STRUCT<item_id: BIGINT, similarity: DOUBLE, start_word: INT, n_words: INT>"


def _bits(shingles: np.ndarray) -> np.ndarray:
    """Rows of 64 votes, +1 or -1, one row for each shingle."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _keys(fingerprint: np.ndarray) -> list[tuple[int, bytes]]:
    return [(i, fingerprint[block].tobytes()) for i, block in enumerate(BLOCKS)]


class BenchmarkIndex:
    """Fingerprints and shingles of benchmark items, by the items' length in words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: dict[int, list[tuple[int, Counter, np.ndarray]]] = defaultdict(list)
        self.blocks: dict[int, dict[tuple[int, bytes], list[int]]] = defaultdict(lambda: defaultdict(list))
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        shingles = [np.empty(0, dtype=np.uint64)]
        for item_id, text in items:
            words = word_hashes(text)
            runs = run_hashes(words, SHINGLE)
            if not len(runs):
                if len(words):
                    self.short[len(words)][int(run_hashes(words, len(words))[0])].append(item_id)
                continue
            fingerprint = _bits(runs).sum(axis=0) > 0
            for key in _keys(fingerprint):
                self.blocks[len(runs)][key].append(len(self.items[len(runs)]))
            self.items[len(runs)].append((item_id, Counter(runs.tolist()), fingerprint))
            shingles.append(runs)
        self.shingles = np.unique(np.concatenate(shingles))
        self.of_size = {
            size: np.unique(np.concatenate([np.fromiter(known, np.uint64, len(known)) for _, known, _ in found]))
            for size, found in self.items.items()
        }
        self.short_runs = {n: np.array(sorted(known), dtype=np.uint64) for n, known in self.short.items()}
        self.likely = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.likely[self.shingles & np.uint64((1 << FILTER_BITS) - 1)] = True

    def leaks(self, text: str | None) -> tuple[list[dict]]:
        """The items that ``text`` holds, each with its most similar window."""
        words = word_hashes(text)
        runs = run_hashes(words, SHINGLE)
        hits = np.flatnonzero(self.likely[runs & np.uint64((1 << FILTER_BITS) - 1)])
        hits = hits[among(runs[hits], self.shingles)]
        best = self._short_items(words)
        for size in self.items if len(hits) else ():
            width = min(size, len(runs))
            # Similar windows share this many shingles with the item, so they hold as many
            # that are known from items of this size.
            shared = -(-(size + width) * SIMILARITY[0] // (SIMILARITY[0] + SIMILARITY[1]))
            own = hits[among(runs[hits], self.of_size[size])]
            if len(own) < shared:
                continue
            known = np.zeros(len(runs) + 1, dtype=np.int64)
            known[own + 1] = 1
            known = known.cumsum()
            starts = np.flatnonzero(known[width:] - known[:-width] >= shared)
            if not len(starts):
                continue
            low = starts[0]
            votes = np.zeros((starts[-1] + width - low + 1, 64), dtype=np.int32)
            np.cumsum(_bits(runs[low : starts[-1] + width]), axis=0, out=votes[1:])
            for start, fingerprint in zip(starts.tolist(), votes[starts - low + width] - votes[starts - low] > 0):
                for leak in self._matches(runs[start : start + width], fingerprint, size):
                    if leak["similarity"] > best.get(leak["item_id"], {"similarity": 0})["similarity"]:
                        best[leak["item_id"]] = leak | {"start_word": start, "n_words": width + SHINGLE - 1}
        return (sorted(best.values(), key=lambda leak: leak["item_id"]),)

    def _short_items(self, words: np.ndarray) -> dict[int, dict]:
        """The items of fewer words than a shingle, each where it first stands."""
        found = {}
        for n_words, known in self.short_runs.items():
            runs = run_hashes(words, n_words)
            starts = np.flatnonzero(among(runs, known))
            for run, first in zip(*(x.tolist() for x in np.unique(runs[starts], return_index=True))):
                for item_id in self.short[n_words][run]:
                    found[item_id] = {"item_id": item_id, "similarity": 1.0, "start_word": int(starts[first]), "n_words": n_words}
        return found

    def _matches(self, window: np.ndarray, fingerprint: np.ndarray, size: int):
        items, blocks = self.items[size], self.blocks[size]
        counts = None
        for number in {n for key in _keys(fingerprint) for n in blocks.get(key, ())}:
            item_id, shingles, other = items[number]
            if np.count_nonzero(fingerprint != other) > RADIUS:
                continue
            counts = counts or Counter(window.tolist())
            shared = (counts & shingles).total()
            either = len(window) + size - shared
            if SIMILARITY[1] * shared >= SIMILARITY[0] * either:
                yield {"item_id": item_id, "similarity": shared / either}


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add leaks to every row of ``docs``: an array of the benchmark items in its text.

    Each has item_id, the similarity (from 0.75 on) of the nearest window, and
    the window's first word and length.  Case of A to Z doesn't matter.  Items of
    fewer than five words are found too, as exact copies; a very common one, say a
    single word, is in many texts.  Null texts hold nothing.  A benchmark of more than
    ``PASS_CHARS`` characters is looked for in several passes, so what is broadcast stays
    bounded.  An earlier column named leaks is replaced.
    """
    usable = benchmark.filter(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    items = usable.select(F.col(item).cast("long").alias("id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    found = docs.withColumn("leaks", F.array().cast(f"ARRAY<{LEAK}>"))
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        index = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])
        found = add_from_text(found, text, f"__more_leaks ARRAY<{LEAK}>", lambda index=index: BenchmarkIndex(index.value).leaks)
        found = found.withColumn("leaks", F.concat("leaks", "__more_leaks")).drop("__more_leaks")
    return found

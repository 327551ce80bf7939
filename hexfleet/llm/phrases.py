"""Phrase collocations mined from stripes.

A stripe belongs to a prefix of up to two words and counts the words that follow
it.  Every block of documents makes its own stripes, and their counters are merged
element by element.  The merged stripes hold all that a phrase is judged by: how
often each extension occurs, how often its parts do, and the most frequent longer
phrase around it.

Most runs of words are rare, and their counters would outgrow the corpus.  So blocks
first exchange short hashes of their runs, and stripes are only made of runs whose hash
is frequent.  Runs that share a hash can let a rare one in, which its exact count then
removes; a frequent one is never lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hexfleet.llm.blocks import GROUPS_PER_PARTITION, among, group_count
from hexfleet.llm.rows import stored
from hexfleet.llm.shingles import MULTIPLIER, mixed

LEAST_COUNT = 10
WORDS = 3
#: A phrase goes if a longer one has at least this percentage of its occurrences.
SUBSUMED = 50
UNKNOWN = "und"
BREAK = b"\xff"
#: A to Z are lower-cased; whatever ends a piece becomes a byte that no UTF-8 text holds.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else 255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
#: Copies of each word's count, so that the phrases of a frequent word spread over as many tasks.
COPIES = 16


class Runs:
    """The distinct runs of one to ``WORDS`` words in the texts of one language.

    ``levels`` holds for each length: the run without its last word (its place in
    the level before), the last word, the count and a hash.  Runs are in the order of
    their prefix.
    """

    def __init__(self, lang: str, texts: list[str | None]):
        vocabulary: dict[bytes, int] = {BREAK: 0}
        marked = b" \xff ".join((t or "").encode().translate(LETTERS).replace(BREAK, b" \xff ") for t in texts)
        words = marked.split()
        found = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words), np.int64, len(words))
        size = len(vocabulary)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, size)
        self.total = int(np.count_nonzero(found))
        self.words = pa.array([b"", *list(vocabulary)[1:]], pa.binary()).cast(pa.string())
        self.levels = []
        run, run_hash = np.zeros(len(found) + 1, np.int64), np.array([xxh3_64_intdigest(lang)], np.uint64)
        for length in range(1, WORDS + 1):
            # run[i] is the run of length - 1 that starts at word i, or -1 where a piece ends inside it.
            last = found[length - 1 :]
            run = run[: len(last)]
            whole = (run >= 0) & (last > 0)
            pairs, which, counts = np.unique(run[whole] * size + last[whole], return_inverse=True, return_counts=True)
            prefix, word = pairs // size, pairs % size
            with np.errstate(over="ignore"):
                run_hash = mixed(run_hash[prefix] * MULTIPLIER + hashes[word])
            self.levels.append((prefix, word, counts, run_hash))
            run = np.full(len(last), -1)
            run[whole] = which

    def stripes(self, frequent: np.ndarray) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
        """(prefix, following, counts) arrays for each length, of the runs whose hash is in ``frequent``."""
        texts = pa.array([""])
        for prefix, word, counts, run_hash in self.levels:
            kept = among(run_hash.astype(np.uint32), frequent)
            heads = np.flatnonzero(np.diff(prefix[kept], prepend=-1))
            ends = pa.array(np.append(heads, np.count_nonzero(kept)), pa.int32())
            following = pa.ListArray.from_arrays(ends, self.words.take(pa.array(word[kept])))
            yield texts.take(pa.array(prefix[kept][heads])), following, pa.ListArray.from_arrays(ends, pa.array(counts[kept]))
            texts = pc.utf8_trim(pc.binary_join_element_wise(texts.take(pa.array(prefix)), self.words.take(pa.array(word)), " "), " ")


def _languages(block: pa.Table) -> Iterator[tuple[str, Runs]]:
    texts: dict[str, list] = {}
    for lang, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    return ((lang, Runs(lang, own)) for lang, own in texts.items())


def merged_stripes(docs: DataFrame, key: str, text: str, lang: str, least: int) -> DataFrame:
    """(lang, prefix, following, count) for every run of up to ``WORDS`` words that occurs
    at least ``least`` times; the null prefix has the number of all words."""
    groups = group_count(docs)
    buckets = groups // GROUPS_PER_PARTITION
    blocks = docs.select(
        F.pmod(F.xxhash64(key, F.length(text)), F.lit(groups)).cast("int").alias("block"),
        F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.col(text).alias("text"),
    )

    def send(block: pa.Table) -> pa.Table:
        # A hash is sent as often as its run occurs, but no more often than it takes to be frequent.
        levels = [level for _, runs in _languages(block) for level in runs.levels]
        hashes = np.concatenate([np.repeat(run_hash, np.minimum(counts, least)) for _, _, counts, run_hash in levels])
        bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        ends = pa.array(np.append(starts, len(order)), pa.int32())
        signatures = pa.ListArray.from_arrays(ends, pa.array(hashes[order].astype(np.uint32).view(np.int32)))
        number = pa.array([block["block"][0].as_py()] * len(found), pa.int32())
        return pa.table({"bucket": pa.array(found.astype(np.int32)), "block": number, "signatures": signatures})

    def compare(bucket: pa.Table) -> pa.Table:
        sent = [x.values.to_numpy().view(np.uint32) for x in bucket["signatures"]]
        ranked = np.sort(np.concatenate(sent))
        frequent = np.unique(ranked[least - 1 :][ranked[least - 1 :] == ranked[: len(ranked) - least + 1]])
        back = [np.unique(own[among(own, frequent)]).view(np.int32) for own in sent]
        return pa.table({"block": bucket["block"], "signatures": pa.array(back, pa.list_(pa.int32()))})

    def make(block: pa.Table, back: pa.Table) -> pa.Table:
        frequent = np.unique(back["signatures"].combine_chunks().flatten().to_numpy().view(np.uint32)) if back.num_rows else np.empty(0, np.uint32)
        parts = []
        for lang, runs in _languages(block):
            total = pa.array([None], pa.string()), pa.array([[""]]), pa.array([[runs.total]], pa.list_(pa.int64()))
            for prefix, following, counts in (total, *runs.stripes(frequent)):
                parts.append(pa.table([pa.array([lang] * len(prefix), pa.string()), prefix, following, counts], names=names))
        return pa.concat_tables(parts) if parts else pa.table([pa.array([], kind) for kind in kinds], names=names)

    names = ["lang", "prefix", "following", "counts"]
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
    sent = blocks.groupBy("block").applyInArrow(send, "bucket INT, block INT, signatures ARRAY<INT>")
    back = sent.groupBy("bucket").applyInArrow(compare, "block INT, signatures ARRAY<INT>").filter(F.size("signatures") > 0)
    stripes = (
        blocks.groupBy("block")
        .cogroup(back.groupBy("block"))
        .applyInArrow(make, "lang STRING, prefix STRING, following ARRAY<STRING>, counts ARRAY<BIGINT>")
    )
    elements = stripes.select("lang", "prefix", F.inline(F.arrays_zip("following", "counts")))
    merged = elements.groupBy("lang", "prefix", "following").agg(F.sum("counts").alias("count"))
    return merged.filter(F.col("prefix").isNull() | (F.col("count") >= least))


def _score(whole: Column, first: Column, rest: Column) -> Column:
    """floor(1000000 * whole² / (first * rest)), exact for counts up to 10^15."""
    whole, first, rest = (c.cast("decimal(16,0)") for c in (whole, first, rest))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole * whole), first * rest)


def mine_phrases(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest collocations of two or three words in each language.

    Words are what spaces and tabs separate inside pieces that punctuation or line
    ends close; A to Z are lower-cased.  A phrase needs ``least`` occurrences.  Its
    score compares its count a with those of its parts, l and r, at its weakest cut:
    floor(1000000 a² / (l r)).  Phrases that mostly occur inside one longer phrase are
    left out.  Returns lang, rank, phrase, a, l, r, n (words of the language) and
    score; equal scores rank by a, then by phrase.  A null language counts as
    ``und``; null and empty texts have no words; repeated rows count each time.
    """
    merged = stored(merged_stripes(docs, key, text, lang, least))
    sizes = merged.filter("prefix IS NULL").select("lang", F.col("count").alias("n"))
    runs = merged.filter("prefix IS NOT NULL").withColumn("phrase", F.ltrim(F.concat_ws(" ", "prefix", "following")))
    single = runs.filter("prefix = ''").select("lang", F.col("phrase").alias("part"), "count")
    double = runs.filter("prefix <> '' AND instr(prefix, ' ') = 0").select("lang", F.col("phrase").alias("part"), "count")
    copied = single.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))

    first = F.substring_index("phrase", " ", 1)
    found = runs.filter("prefix <> ''").select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        first.alias("first"),
        F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)").alias("rest"),
        F.col("prefix").alias("head"),
        F.col("following").alias("last"),
        F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int").alias("copy"),
    )
    for part in ("first", "last"):
        counts = copied.select("lang", "copy", F.col("part").alias(part), F.col("count").alias(f"n_{part}"))
        found = found.join(counts, ["lang", "copy", part])
    longer = found.filter(F.col("head") != F.col("first"))
    for part in ("head", "rest"):
        longer = longer.join(double.select("lang", F.col("part").alias(part), F.col("count").alias(f"n_{part}")), ["lang", part])
    around = longer.select("lang", "a", F.explode(F.array("head", "rest")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    shorter = found.filter(F.col("head") == F.col("first")).join(around, ["lang", "phrase"], "left")
    shorter = shorter.filter(F.coalesce(100 * F.col("around") < SUBSUMED * F.col("a"), F.lit(True)))

    def cut(left: str, right: str) -> Column:
        score = _score(F.col("a"), F.col(left), F.col(right))
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    one, two = cut("n_first", "n_rest"), cut("n_head", "n_last")
    weakest = F.when(one["score"] <= two["score"], one).otherwise(two)
    scored = shorter.select("lang", "phrase", "a", cut("n_first", "n_last").alias("cut")).union(
        longer.select("lang", "phrase", "a", weakest.alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

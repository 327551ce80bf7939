"""Secret scanning by corpus-wide ownership frequency.

Patterns find candidate credentials.  Counted over the corpus by distinct
repositories and owners, a value that many owners hold is a copied example, while
one that stays with its owner looks live.  The same count tells which opaque
tokens without any telling name beside them are credentials too.

Everything is built from Spark's own functions; only spans and value hashes are
shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.sources.store import checkpointed

#: From this many owners on, a value is a widely copied example.
EXAMPLE_OWNERS = 5
PLACEHOLDER = "[SECRET]"
SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, the group that holds the value, and the
    value's least length.  Shorter matches are dropped after matching."""

    name: str
    pattern: str
    group: int
    least: int


BASE_KINDS = (
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A long token of letters and digits; a secret only if it stays with few owners.
OPAQUE = Kind("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = (*BASE_KINDS, OPAQUE)


def candidate_spans(text: Column, number: int) -> Column:
    """Array of the leftmost non-overlapping matches of kind ``number`` in ``text``,
    with start and exclusive end in code points and a hash of the value."""
    kind = KINDS[number]
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    pieces = F.slice(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")), F.lit(1), F.size(matches))
    none = F.array().cast(f"array<{SPAN}>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]
        end = start + F.length(piece["match"])
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.xxhash64(piece["value"]).alias("value")
        ).cast(SPAN)
        found = F.when(F.length(piece["value"]) >= kind.least, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(kind.pattern), F.aggregate(pieces, begin, add, lambda x: x["found"])).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Find secrets in every whole text of ``docs`` and judge them by who holds them.

    Returns for each row of ``docs``: the ``repository`` column, text_key (of the
    repository and text), base (array of the spans of ``BASE_KINDS``) and judged
    (array of all spans: start, kind, end, n_repositories, n_owners and live).
    Base spans always stay.  Opaque tokens join them only while fewer than
    ``EXAMPLE_OWNERS`` owners hold them and no base span overlaps them.  A null
    text counts as empty; rows without an owner count as one owner.
    """
    content = F.coalesce(text, F.lit(""))
    base = F.array_sort(F.concat(*(candidate_spans(F.col("content"), i) for i in range(len(BASE_KINDS)))))

    def clear(x: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))

    found = checkpointed(
        docs.select(
            F.col(repository).alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), content.alias("content")
        )
        .select("repository", "owner", _text_key("repository", "content"), base.alias("base"), "content")
        .select("repository", "owner", "text_key", "base", F.filter(candidate_spans(F.col("content"), len(BASE_KINDS)), clear).alias("opaque"))
    )
    spans = found.select("repository", "owner", "text_key", F.explode(F.concat("base", "opaque")).alias("span"))
    holders = spans.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")
    )
    live = F.col("n_owners") < EXAMPLE_OWNERS
    judged = (
        spans.join(holders, F.col("span.value") == F.col("value"))
        .filter((F.col("span.kind") < len(BASE_KINDS)) | live)
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "span.kind", "span.end", "n_repositories", "n_owners", live.alias("live")))).alias("judged"))
    )
    return found.select(F.col("repository").alias(repository), "text_key", "base").join(judged, "text_key", "left")


def _text_key(repository: str, content: str) -> Column:
    return F.md5(F.concat_ws("\n", F.coalesce(F.col(repository).cast("string"), F.lit("")), content)).alias("text_key")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end in order, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``PLACEHOLDER``.

    Widely copied examples stay readable.  All rows and columns stay; rows
    without secrets are unchanged, null texts too.
    """
    found = find_secrets(docs, text, repository, owner)
    live = (
        found.select(F.col("text_key").alias("__text_key"), F.filter("judged", lambda s: s["live"]).alias("__live"))
        .filter(F.size("__live") > 0)
        .dropDuplicates(["__text_key"])
    )
    content = F.col(text)

    def cut(so_far: Column, span: Column) -> Column:
        # A span that begins inside the last one only lengthens it.
        gap = F.substring(content, so_far["at"] + 1, F.greatest(F.lit(0), span["start"] - so_far["at"]))
        mark = F.when(span["start"] < so_far["at"], "").otherwise(PLACEHOLDER)
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["done"], gap, mark).alias("done")
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    redacted = F.aggregate(
        "__live", begin, cut, lambda x: F.concat(x["done"], F.substring(content, x["at"] + 1, F.length(content)))
    )
    key = _text_key(repository, F.coalesce(text, F.lit(""))).alias("__text_key")
    joined = docs.select("*", key).join(live, "__text_key", "left")
    return joined.withColumn(text, F.when(F.col("__live").isNull(), content).otherwise(redacted)).select(*docs.columns)

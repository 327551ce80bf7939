"""Documents in blocks, and which blocks have something in common.

Operators that look for repeated text need to know which pieces of a document
occur in others.  Comparing every piece as a row of its own would shuffle many
times the corpus.  Here documents are dealt into blocks; each block sends one
array of signatures for each bucket of signatures, and gets back those that
another block holds as well.  A block sends each signature once, however many of
its documents hold it, so a text that a third of all documents repeat costs no
task more than one entry from each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows without an id come after all others.
LAST = (1 << 63) - 1
#: Blocks for each shuffle partition: small groups keep memory low.
GROUPS_PER_PARTITION = 4


def group_count(docs: DataFrame) -> int:
    """Blocks to deal into; it follows ``spark.sql.shuffle.partitions``, which
    is sized so that a partition of the input fits into a task's memory."""
    return GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, key: str, text: str | Column) -> DataFrame:
    """(block, id, text) of every row; null ids become ``LAST``."""
    text = F.col(text) if isinstance(text, str) else text
    row_id = F.coalesce(F.col(key).cast("long"), F.lit(LAST))
    return docs.select(
        F.pmod(F.xxhash64(row_id, F.length(text)), F.lit(group_count(docs))).cast("int").alias("block"),
        row_id.alias("id"),
        text.alias("text"),
    )


def own_id(column: str = "id"):
    """The id as it was given."""
    return F.when(F.col(column) != LAST, F.col(column))


def by_bucket(values: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """The values in groups, by a hash that doesn't depend on their order."""
    bucket = (values >> np.uint64(17)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return list(zip(found.tolist(), np.split(values[order], starts[1:])))


def shared_signatures(blocks: DataFrame, signatures: Callable[[str | None], np.ndarray], common: int = 0) -> DataFrame:
    """The signatures of each block's texts that other blocks hold too.

    ``signatures`` gives the 64-bit signatures of one text.  Returns (block,
    signatures, common): arrays, several rows for a block; the second array holds
    those found in more than ``common`` blocks, if that is set.
    """
    # Each block answers to each bucket, so there are fewer buckets than blocks.
    buckets = group_count(blocks) // GROUPS_PER_PARTITION

    def send(block: pa.Table) -> pa.Table:
        found = [signatures(text.as_py()) for text in block["text"]]
        dealt = by_bucket(np.unique(np.concatenate(found)), buckets)
        number = block["block"][0].as_py()
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in dealt], pa.int32()),
                "block": pa.array([number] * len(dealt), pa.int32()),
                "signatures": pa.array([v.view(np.int64) for _, v in dealt], pa.list_(pa.int64())),
            }
        )

    def compare(bucket: pa.Table) -> pa.Table:
        sent = bucket["signatures"].combine_chunks()
        _, which, counts = np.unique(sent.flatten().to_numpy(), return_inverse=True, return_counts=True)
        held_by = np.split(counts[which], np.cumsum(sent.value_lengths().to_numpy())[:-1])
        values = [x.values.to_numpy() for x in sent]
        return pa.table(
            {
                "block": bucket["block"],
                "signatures": pa.array([v[n > 1] for v, n in zip(values, held_by)], pa.list_(pa.int64())),
                "common": pa.array([v[n > common] if common else v[:0] for v, n in zip(values, held_by)], pa.list_(pa.int64())),
            }
        )

    sent = blocks.groupBy("block").applyInArrow(send, "bucket INT, block INT, signatures ARRAY<BIGINT>")
    back = sent.groupBy("bucket").applyInArrow(compare, "block INT, signatures ARRAY<BIGINT>, common ARRAY<BIGINT>")
    return back.filter(F.size("signatures") > 0)


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of arrays, as unsigned hashes."""
    chunks = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table[column].chunks]
    return np.concatenate([np.empty(0, np.int64), *chunks]).view(np.uint64)


def held_twice(found: list[np.ndarray]) -> np.ndarray:
    """The values that at least two of the arrays hold; each holds a value once."""
    values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
    return values[counts > 1]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the values are in ``known``, an array in ascending order."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values

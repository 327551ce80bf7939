"""Shared helpers of the text operators: Python work on each row, and row selection."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexfleet.sources.store import checkpointed

ROWS_AT_ONCE = 500


def add_from_text(docs: DataFrame, text: str, added: str, make: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """Add the columns of the DDL schema ``added``, worked out from each row's ``text``.

    ``make`` runs once in each task and returns the function from a text to the
    new values.  All rows and the other columns stay; columns that are named
    like new ones are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names]
    given = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__given"))
    schema = StructType([*given.schema.fields[:-1], *new.fields])
    kinds = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = zip(*(work(x.as_py()) for x in part.column(len(kept))))
                columns = [pa.array(values, kind) for values, kind in zip(rows, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], names=[*kept, *new.names])

    return given.mapInArrow(run, schema)


def held_out(key: str) -> Column:
    """True for the third of all rows, by a checksum of the key, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are no more, chosen by a hash of ``key``.

    The same table always gives the same rows, whatever its partitions.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))


def bounded_sample_of_each(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of every value of ``group``, or all of a value that has no more.

    Rows are chosen by a hash of ``key``, so the same table always gives the same.
    The values are few enough to be broadcast; rows without one are left out.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("__rows"))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(F.broadcast(counts), group).filter(place * F.col("__rows") < most).drop("__rows")


def stored(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, and the disk of its steps freed.

    Spark deletes the shuffle files of finished steps once the driver has
    collected the objects that describe them.  A job of several steps asks for
    that here; otherwise the files of all its steps would lie on disk together.
    """
    done = checkpointed(df)
    del df
    gc.collect()
    done.sparkSession.sparkContext._jvm.System.gc()
    return done


def stored_and_freed(df: DataFrame, patience: float = 5.0) -> DataFrame:
    """Like :func:`stored`, but goes on only when the disk of the steps is free.

    Spark lets go of a finished plan about a second after its end, so one collection
    right then may find it still in use.  For jobs whose every step needs much of the
    disk; ``patience`` bounds the wait in seconds, should the caller keep the plan.
    """
    plan = df.sparkSession.sparkContext._jvm.java.lang.ref.WeakReference(df._jdf.queryExecution())
    done = stored(df)
    del df
    end = time.monotonic() + patience
    while not plan.refersTo(None) and time.monotonic() < end:
        time.sleep(0.25)
        gc.collect()
        done.sparkSession.sparkContext._jvm.System.gc()
    return done

"""Ordered per-key sequences that stay balanced when one key is huge.

Many telemetry questions follow a truck-day's pings in time order: distances
between consecutive fixes, runs inside a zone, transitions between zones.  A
window partitioned by (truck_id, date) would put a whole day in one task, and a
shared tracker id can carry a large share of all rows.  These helpers therefore
cut every key into time blocks (``block_seconds`` wide) and

* run the window per (key, block), which bounds each task by one block, then
* stitch the blocks through a small "edge" table holding each block's first
  and last record; its window per key spans at most one row per block.

Ties in the ordering columns are broken by the payload columns, so the order is
total and the window and edge tables agree on it.  NULLs sort after values in
every column, as in the usual SQL default for ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexfleet.config import execution_config
from hexfleet.functions.timeparts import wall_clock_seconds

BLOCK = "__blk"


def _unique(cols: list[str]) -> list[str]:
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def _with_block(df: DataFrame, time_col: str, block_seconds: int | None) -> DataFrame:
    if block_seconds is None:
        block_seconds = execution_config(df.sparkSession).sequence_block_seconds
    return df.withColumn(BLOCK, F.floor(wall_clock_seconds(F.col(time_col)) / F.lit(block_seconds)))


def block_width(execution) -> int | None:
    """Block width of an explicit execution config, or None to read the session setting."""
    return execution.sequence_block_seconds if execution is not None else None


def _null_flag(c: str) -> str:
    return f"__null_{c}"


def _sort_fields(cols: list[str]) -> list[str]:
    """Each column preceded by its NULL flag, so NULLs order last in windows and structs."""
    fields: list[str] = []
    for c in cols:
        fields += [_null_flag(c), c]
    return fields


def _flagged(df: DataFrame, keys: list[str], cols: list[str], nulls_first: bool = False) -> DataFrame:
    def flag(c: str) -> Column:
        return F.col(c).isNotNull() if nulls_first else F.col(c).isNull()

    return df.select(*keys, *[x for c in cols for x in (flag(c).alias(_null_flag(c)), F.col(c))])


def consecutive_pairs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    payload: list[str] = (),
    block_seconds: int | None = None,
) -> DataFrame:
    """Every pair of consecutive rows per key as ``keys, prev, cur``.

    ``order[0]`` must be a timestamp; ``prev`` and ``cur`` are structs of the
    order and payload columns.  A key with n rows yields n - 1 pairs.
    """
    cols = _unique(list(order) + list(payload))
    fields = _sort_fields(cols)
    rec = F.struct(*[F.col(c) for c in fields])
    blocked = _with_block(_flagged(df, keys, cols), order[0], block_seconds)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*fields)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = blocked.select(
        *keys,
        BLOCK,
        F.lag(rec).over(w).alias("prev"),
        rec.alias("cur"),
        F.last(rec).over(whole).alias("__block_last"),
    )
    inner = staged.where(F.col("prev").isNotNull()).select(*keys, "prev", "cur")
    # The first row of a block is the one without a predecessor in it.
    edges = staged.where(F.col("prev").isNull()).select(
        *keys, BLOCK, F.col("cur").alias("first"), F.col("__block_last").alias("last")
    )
    we = Window.partitionBy(*keys).orderBy(BLOCK)
    across = (
        edges.select(*keys, F.lag("last").over(we).alias("prev"), F.col("first").alias("cur"))
        .where(F.col("prev").isNotNull())
    )
    return inner.unionByName(across)


def label_runs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    state: Column,
    payload: list[str] = (),
    block_seconds: int | None = None,
    nulls_first: bool = False,
) -> DataFrame:
    """Tag each row with the run of equal ``state`` values it belongs to.

    A run is a maximal stretch of consecutive rows (per key, in ``order``) whose
    state is equal, NULL equal to NULL.  Adds ``run_state``, ``run_start`` (the
    full record of the run's first row, unique per run within a key) and
    ``is_run_start``.
    """
    base = df.withColumn("run_state", state)
    cols = _unique(list(order) + list(payload) + ["run_state"])
    fields = _sort_fields(cols)
    rec = F.struct(*[F.col(c) for c in fields])
    blocked = _with_block(_flagged(base, keys, cols, nulls_first), order[0], block_seconds)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*fields)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_state = F.lag("run_state").over(w)
    rn = F.row_number().over(w)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        blocked.withColumn("__rn", rn)
        .withColumn("__rec", rec)
        .withColumn("__last", F.last("__rec").over(whole))
        .withColumn("__inner_start", (F.col("__rn") > 1) & ~F.col("run_state").eqNullSafe(prev_state))
        .withColumn("__start_rec", F.when(F.col("__inner_start"), F.col("__rec")))
        .withColumn("__last_inner", F.last("__start_rec", ignorenulls=True).over(upto))
        .withColumn("__last_inner_block", F.last("__start_rec", ignorenulls=True).over(whole))
    )
    edges = rows.where(F.col("__rn") == 1).select(
        *keys, BLOCK, F.col("__rec").alias("__first"), "__last", F.col("__last_inner_block").alias("__last_inner_start")
    )
    we = Window.partitionBy(*keys).orderBy(BLOCK)
    before = we.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("__last").over(we)
    carried = (
        edges.withColumn(
            "__first_is_start",
            prev_last.isNull() | ~F.col("__first.run_state").eqNullSafe(prev_last.getField("run_state")),
        )
        .withColumn(
            "__block_last_start",
            F.coalesce(F.col("__last_inner_start"), F.when(F.col("__first_is_start"), F.col("__first"))),
        )
        .withColumn("__carry_in", F.last("__block_last_start", ignorenulls=True).over(before))
        .select(*keys, BLOCK, "__first_is_start", "__first", "__carry_in")
    )
    joined = rows.join(carried, [*keys, BLOCK], "inner")
    first_row = F.col("__rn") == 1
    run_start = F.coalesce(
        F.col("__last_inner"), F.when(F.col("__first_is_start"), F.col("__first")), F.col("__carry_in")
    )
    return (
        joined.withColumn("run_start", run_start)
        .withColumn("is_run_start", F.col("__inner_start") | (first_row & F.col("__first_is_start")))
        .select(*keys, *cols, "run_start", "is_run_start")
    )

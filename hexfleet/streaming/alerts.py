"""Count-threshold alerts per truck-day, raised once in arrival order.

Each truck-day keeps a tiny state: how many qualifying pings it has seen and,
until the alert fires, the first ones.  Within a micro-batch a key's rows are
ordered by (received_at, timestamp, latitude, longitude); the alert fires on
the ping that brings the count to the threshold and never again.  State lives
in the checkpointed state store, and the append-only file sink commits with the
checkpoint, so every alert is written exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "seen LONG, fired BOOLEAN, first_ts TIMESTAMP_NTZ"
ORDER = ["received_at", "timestamp", "latitude", "longitude"]


def _threshold_fn(threshold: int, with_zone: bool):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen, fired, first_ts = (0, False, None)
        if state.exists:
            seen, fired, first_ts = state.get
        rows = pd.concat(list(batches), ignore_index=True)
        if fired or rows.empty:
            return
        rows = rows.sort_values(ORDER, na_position="last", kind="mergesort").reset_index(drop=True)
        needed = threshold - int(seen)
        if len(rows) < needed:
            head_ts = rows["timestamp"].min()
            first = head_ts if first_ts is None else min(first_ts, head_ts)
            state.update((int(seen) + len(rows), False, first))
            return
        trigger = rows.iloc[needed - 1]
        head_ts = rows["timestamp"].iloc[:needed].min()
        first = head_ts if first_ts is None else min(first_ts, head_ts)
        record = {
            "truck_id": [key[0]],
            "date": [key[1]],
            "alert_received_at": [trigger["received_at"]],
            "first_ts": [first],
        }
        if with_zone:
            record["zone"] = [trigger["restricted_violation"]]
        state.update((int(threshold), True, None))
        yield pd.DataFrame(record)

    return step


def threshold_alerts(
    events: DataFrame,
    qualifies: Column,
    threshold: int,
    first_ts_name: str,
    with_zone: bool = False,
) -> DataFrame:
    """Alerts per (truck_id, date) when the count of qualifying rows reaches ``threshold``."""
    from hexfleet.session import ship_package

    ship_package(events.sparkSession)
    cols = ["truck_id", "date", *ORDER] + (["restricted_violation"] if with_zone else [])
    picked = events.where(qualifies).select(*cols)
    out_schema = "truck_id STRING, date DATE, alert_received_at TIMESTAMP, first_ts TIMESTAMP_NTZ" + (
        ", zone STRING" if with_zone else ""
    )
    alerts = picked.groupBy("truck_id", "date").applyInPandasWithState(
        _threshold_fn(threshold, with_zone),
        outputStructType=out_schema,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return alerts.withColumnRenamed("first_ts", first_ts_name)


def start_alert_sink(alerts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to a Parquet table with a checkpoint (exactly-once)."""
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_dir)


def off_hours_flag(hour_col: Column, start_hour: int = 7, end_hour: int = 18) -> Column:
    """Off hours: strictly before the shift start or strictly after the shift end."""
    return (hour_col < F.lit(start_hour)) | (hour_col > F.lit(end_hour))

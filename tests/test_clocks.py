"""Repair of rolled-back device clocks."""

import datetime as dt
import os

from hexfleet.operators.clocks import days_to_score_again, repair_rolled_back_clocks
from hexfleet.sources import tables

PERIOD = dt.timedelta(days=7168)


def test_clocks_move_to_the_nearest_period(spark):
    # Made-up reports that all arrive at noon UTC, one hour later by local time.
    arrival = dt.datetime(2025, 3, 4, 12, tzinfo=dt.timezone.utc)
    local = dt.datetime(2025, 3, 4, 13)
    second = dt.timedelta(seconds=1)
    lags = [(0 * second, 0), (PERIOD, 1), (2 * PERIOD + second, 2), (PERIOD / 2, 1), (PERIOD / 2 - second, 0), (-PERIOD, 0)]
    rows = [(str(i), local - lag, None, float("nan"), None, arrival) for i, (lag, _) in enumerate(lags)]
    repaired = repair_rolled_back_clocks(spark.createDataFrame(rows, tables.STORED_PINGS_SCHEMA))
    found = {r["truck_id"]: r for r in repaired.collect()}
    for i, (lag, times) in enumerate(lags):
        row = found[str(i)]
        assert (row["timestamp"], row["device_timestamp"], row["repaired"]) == (local - lag + times * PERIOD, local - lag, times > 0)
    days = {(r["truck_id"], r["date"]) for r in days_to_score_again(repaired).collect()}
    assert days == {(str(i), (local - lag + k * PERIOD).date()) for i, (lag, times) in enumerate(lags) if times for k in (0, times)}
    again = repair_rolled_back_clocks(repaired.select(*tables.STORED_PINGS_SCHEMA.fieldNames()))
    assert again.where("repaired").count() == 0

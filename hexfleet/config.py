"""Tunable parameters of detection, grid and execution, in one frozen object each.

The defaults are the operating values of the detector: changing them changes
which truck-days are flagged, so they are kept together and passed explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GridSpec:
    """Pointy-top hexagon grid on a local equirectangular plane.

    Points are projected about (origin_lat, origin_lon) onto a plane measured in
    metres, then binned into hexagons with ``edge_m`` long edges (about 0.1 km2 at
    200 m).  The projection suits a region of a few hundred kilometres, which is
    the extent of one fleet's operating area.
    """

    origin_lat: float = 47.214
    origin_lon: float = 8.371
    edge_m: float = 200.0
    earth_radius_m: float = 6371000.0


@dataclass(frozen=True)
class DetectionConfig:
    """Thresholds of the truck-day scoring rules."""

    # Rule 1: a day with at least this many restricted-zone pings scores 1.0.
    restricted_min_pings: int = 3
    restricted_score: float = 1.0
    # Rule 2: a day with more than this many off-hours pings scores 0.85.
    off_hours_max_pings: int = 5
    off_hours_score: float = 0.85
    # Off hours are hours strictly before ``work_start_hour`` or strictly after
    # ``work_end_hour`` (so 18:59:59 is still work time).
    work_start_hour: int = 7
    work_end_hour: int = 18
    # A ping is "dwell" when it is outside authorized zones and slower than this.
    dwell_speed_kmh: float = 5.0
    # Dwell score: 0 up to the fleet p90, then 0.5 + 0.25 * (ratio - 1), capped at 1.
    dwell_default_p90: float = 5.0
    dwell_weight: float = 0.7
    dwell_reason_min_score: float = 0.55
    # Severity cut-offs on the final score; "medium" and above are anomalies.
    high_cutoff: float = 0.85
    medium_cutoff: float = 0.55
    low_cutoff: float = 0.30
    # Cover radii, in grid rings.
    authorized_rings: int = 3
    restricted_small_rings: int = 1
    restricted_large_rings: int = 2
    restricted_large_radius_km: float = 1.0
    # Decimal places of the published scores.
    score_digits: int = 3


@dataclass(frozen=True)
class ExecutionConfig:
    """Knobs that shape physical plans, not results."""

    # A zone cover is broadcast to the ping scan only while it has at most this
    # many rows; beyond that the lookup becomes a shuffled equi-join.
    broadcast_max_rows: int = 2_000_000
    # Ordered per-truck-day operators split each day into blocks of this many
    # seconds, so one very busy tracker id never lands in a single task.
    sequence_block_seconds: int = 900


DEFAULT_GRID = GridSpec()
DEFAULT_DETECTION = DetectionConfig()
DEFAULT_EXECUTION = ExecutionConfig()


BLOCK_SECONDS_CONF = "hexfleet.sequence.blockSeconds"
BROADCAST_MAX_ROWS_CONF = "hexfleet.covers.broadcastMaxRows"


def execution_config(spark) -> ExecutionConfig:
    """Execution knobs, overridable per session with ``hexfleet.*`` settings.

    ``hexfleet.sequence.blockSeconds`` narrows the time blocks of ordered per-day
    work when one tracker id is very hot; ``hexfleet.covers.broadcastMaxRows``
    moves the bound beyond which zone covers are joined without broadcasting.
    """
    block = spark.conf.get(BLOCK_SECONDS_CONF, None)
    bound = spark.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return ExecutionConfig(
        broadcast_max_rows=int(bound) if bound else DEFAULT_EXECUTION.broadcast_max_rows,
        sequence_block_seconds=int(block) if block else DEFAULT_EXECUTION.sequence_block_seconds,
    )

"""Hexagonal grid as Spark column expressions.

Two operations are needed by the zone lookups: point -> cell and cell -> disk of
cells within k rings.  Both are plain arithmetic, so they stay inside whole-stage
code generation and need no Python on the executors.

Cell ids pack axial coordinates (q, r) into one BIGINT:
``cell = (q + 2^30) * 2^31 + (r + 2^30)``.  Packing is linear, so the neighbour at
axial offset (dq, dr) is ``cell + dq * 2^31 + dr``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexfleet.config import DEFAULT_GRID, GridSpec

AXIS_OFFSET = 1 << 30
Q_STRIDE = 1 << 31


def valid_position(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present, finite numbers within WGS84 bounds."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _num(value: float) -> str:
    """A DOUBLE literal in Spark SQL that round-trips ``value`` exactly."""
    return f"{value!r}D"


def plane_position(lat: str, lon: str, grid: GridSpec = DEFAULT_GRID) -> tuple[Column, Column]:
    """(x, y) of a point in metres east and north of the grid origin."""
    R = _num(grid.earth_radius_m)
    x = f"({R} * radians(`{lon}` - {_num(grid.origin_lon)}) * {_num(math.cos(math.radians(grid.origin_lat)))})"
    y = f"({R} * radians(`{lat}` - {_num(grid.origin_lat)}))"
    return F.expr(x), F.expr(y)


def add_cell(
    df: DataFrame,
    lat: str,
    lon: str,
    out: str = "cell",
    grid: GridSpec = DEFAULT_GRID,
) -> DataFrame:
    """Append the grid cell of (lat, lon) as ``out``; NULL for invalid positions.

    Points are projected to metres about the grid origin,
    ``x = R * rad(lon - lon0) * cos(rad lat0)`` and ``y = R * rad(lat - lat0)``,
    then to fractional axial coordinates ``q = (sqrt3/3 * x - y/3) / edge`` and
    ``r = (2/3 * y) / edge``.  Cube rounding: each of q, r, s = -q - r is rounded
    half up, and the component that moved most is recomputed from the other two.
    The steps are separate projections so each intermediate value is computed
    once per row.
    """
    qf, rf, qr, rr, sr, dq, dr, ds = (f"__{out}_{n}" for n in ("qf", "rf", "qr", "rr", "sr", "dq", "dr", "ds"))
    R = _num(grid.earth_radius_m)
    x = f"({R} * radians(`{lon}` - {_num(grid.origin_lon)}) * {_num(math.cos(math.radians(grid.origin_lat)))})"
    y = f"({R} * radians(`{lat}` - {_num(grid.origin_lat)}))"
    edge = _num(grid.edge_m)
    fractional = df.withColumns(
        {
            qf: F.expr(f"({_num(math.sqrt(3.0) / 3.0)} * {x} - {y} / 3.0D) / {edge}"),
            rf: F.expr(f"({_num(2.0 / 3.0)} * {y}) / {edge}"),
        }
    )
    rounded = fractional.withColumns(
        {
            qr: F.expr(f"floor({qf} + 0.5D)"),
            rr: F.expr(f"floor({rf} + 0.5D)"),
            sr: F.expr(f"floor(-{qf} - {rf} + 0.5D)"),
        }
    )
    moved = rounded.withColumns(
        {
            dq: F.expr(f"abs({qr} - {qf})"),
            dr: F.expr(f"abs({rr} - {rf})"),
            ds: F.expr(f"abs({sr} - (-{qf} - {rf}))"),
        }
    )
    q_most = f"({dq} > {dr} AND {dq} > {ds})"
    q = f"CASE WHEN {q_most} THEN -{rr} - {sr} ELSE {qr} END"
    r = f"CASE WHEN NOT {q_most} AND {dr} > {ds} THEN -{qr} - {sr} ELSE {rr} END"
    valid = (
        f"`{lat}` IS NOT NULL AND `{lon}` IS NOT NULL AND NOT isnan(`{lat}`) AND NOT isnan(`{lon}`)"
        f" AND `{lat}` BETWEEN -90.0D AND 90.0D AND `{lon}` BETWEEN -180.0D AND 180.0D"
    )
    cell = F.expr(
        f"CASE WHEN {valid} THEN CAST((({q}) + {AXIS_OFFSET}L) * {Q_STRIDE}L + (({r}) + {AXIS_OFFSET}L) AS BIGINT) END"
    )
    kept = [c for c in df.columns if c != out]
    return moved.select(*kept, cell.alias(out))


def cell_q(cell: Column) -> Column:
    """Axial q coordinate of a packed cell id."""
    return F.floor(cell / F.lit(Q_STRIDE)) - F.lit(AXIS_OFFSET)


def cell_r(cell: Column) -> Column:
    """Axial r coordinate of a packed cell id."""
    return F.pmod(cell, F.lit(Q_STRIDE)) - F.lit(AXIS_OFFSET)


def hex_distance(a: Column, b: Column) -> Column:
    """Number of rings between two cells: max(|dq|, |dr|, |dq + dr|)."""
    dq = cell_q(a) - cell_q(b)
    dr = cell_r(a) - cell_r(b)
    return F.greatest(F.abs(dq), F.abs(dr), F.abs(dq + dr))


def disk_offsets(rings: Column) -> Column:
    """ARRAY of packed id offsets of the 3k(k+1)+1 cells within ``rings`` (k) of a centre.

    Built from sequences, so every ring count works and a zone table expands with a
    single ``explode`` and no join.
    """
    k = rings.cast("bigint")

    def column(dq: Column) -> Column:
        rows = F.sequence(F.greatest(-k, -dq - k), F.least(k, -dq + k))
        return F.transform(rows, lambda dr: dq * F.lit(Q_STRIDE) + dr)

    return F.flatten(F.transform(F.sequence(-k, k), column))


def tile_of(cell: Column, rings: int) -> Column:
    """The square tile, 2k+1 cells wide for ``rings`` (k), that a cell lies in."""
    width = F.lit(2 * rings + 1)
    return F.floor(cell_q(cell) / width) * F.lit(Q_STRIDE) + F.floor(cell_r(cell) / width)


def tiles_around(cell: Column, rings: int) -> Column:
    """ARRAY of the tiles, four at most, that hold every cell within ``rings`` of ``cell``.

    Joining on tiles and then filtering by distance finds all neighbours without a
    row for each cell of the disk.
    """
    corners = [F.lit(dq * Q_STRIDE + dr) for dq in (-rings, rings) for dr in (-rings, rings)]
    return F.array_distinct(F.array(*(tile_of(cell + corner, rings) for corner in corners)))


def cell_center(cell: Column, grid: GridSpec = DEFAULT_GRID) -> tuple[Column, Column]:
    """(lat, lon) of a cell's centre; the inverse of the projection in ``add_cell``."""
    q = cell_q(cell).cast("double")
    r = cell_r(cell).cast("double")
    x = F.lit(grid.edge_m) * (F.lit(math.sqrt(3.0)) * q + F.lit(math.sqrt(3.0) / 2.0) * r)
    y = F.lit(grid.edge_m) * F.lit(1.5) * r
    cos_lat0 = math.cos(math.radians(grid.origin_lat))
    lat = F.lit(grid.origin_lat) + F.degrees(y / F.lit(grid.earth_radius_m))
    lon = F.lit(grid.origin_lon) + F.degrees(x / (F.lit(grid.earth_radius_m) * F.lit(cos_lat0)))
    return lat, lon

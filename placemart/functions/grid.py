"""Planar hexagonal grid over an equal-area sinusoidal projection.

A point (lat, lon) is projected to kilometres with ``x = R * rad(lon) * cos(rad(lat))``,
``y = R * rad(lat)``, converted to axial hex coordinates for the edge length
of the resolution, and cube-rounded to the containing cell.  Cell ids are the
text ``'<res>:<q>:<r>'``.  The arithmetic is plain column expressions, so
indexing runs inside generated JVM code with no Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in km used by the projection.
EARTH_RADIUS_KM = 6371.0088
# Hexagon edge length in km per resolution 7, 8, 9, 10.
EDGE_KM = {7: 1.406476, 8: 0.531414, 9: 0.200786, 10: 0.075864}
RESOLUTIONS = (7, 8, 9, 10)

_SQRT3 = math.sqrt(3.0)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hex_cell(lat: Column | str, lon: Column | str, res: int) -> Column:
    """Cell id of a point at one resolution; null for a null, NaN or out-of-range point.

    An unusable point becomes null at the start instead of being sorted out at
    the end: Spark computes repeated terms once only where no condition guards them.
    """
    lat, lon = _c(lat), _c(lon)
    edge = EDGE_KM[res]
    valid = (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & (F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0)
    )
    lat = F.when(valid, lat)
    x = F.lit(EARTH_RADIUS_KM) * F.radians(lon) * F.cos(F.radians(lat))
    y = F.lit(EARTH_RADIUS_KM) * F.radians(lat)
    q = (F.lit(_SQRT3 / 3.0) * x - y / 3.0) / edge
    r = (F.lit(2.0 / 3.0) * y) / edge
    s = -q - r
    rq, rr, rs = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs - s)
    fix_q = dq > F.greatest(dr, ds)
    fix_s = ds > dr
    cell_q = F.when(fix_q, -rr - rs).otherwise(rq)
    cell_r = F.when(fix_q | fix_s, rr).otherwise(-rq - rs)
    return F.concat(F.lit(f"{res}:"), cell_q.cast("string"), F.lit(":"), cell_r.cast("string"))


def cell_columns(lat: Column | str, lon: Column | str, resolutions=RESOLUTIONS) -> dict[str, Column]:
    """``{'cell_r7': ..., 'cell_r10': ...}`` for ``DataFrame.withColumns``."""
    return {f"cell_r{res}": hex_cell(lat, lon, res) for res in resolutions}


def cell_centre(cell: Column | str, res: int) -> tuple[Column, Column]:
    """(lat, lon) of the centre of a cell id of the given resolution."""
    parts = F.split(_c(cell), ":")
    q = parts.getItem(1).cast("double")
    r = parts.getItem(2).cast("double")
    edge = EDGE_KM[res]
    x = F.lit(edge * _SQRT3) * (q + r / 2.0)
    y = F.lit(edge * 1.5) * r
    lat = F.degrees(y / EARTH_RADIUS_KM)
    lon = F.degrees(x / (F.lit(EARTH_RADIUS_KM) * F.cos(F.radians(lat))))
    return lat, lon


def parent_cell(cell: Column | str, res: int, parent_res: int) -> Column:
    """Coarser cell containing the centre of ``cell``.

    A planar grid does not nest exactly: the parent may differ from the coarse
    cell of a point inside the child, by at most one cell.
    """
    lat, lon = cell_centre(cell, res)
    return hex_cell(lat, lon, parent_res)


def cell_window(cell: Column | str) -> Column:
    """A cell id and those of the six adjacent cells, as an array."""
    parts = F.split(_c(cell), ":")
    q, r = parts.getItem(1).cast("long"), parts.getItem(2).cast("long")
    steps = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    return F.array(*[F.concat_ws(":", parts.getItem(0), (q + dq).cast("string"), (r + dr).cast("string")) for dq, dr in steps])


def curve_position(cell: Column | str) -> Column:
    """Position of a cell id on a space-filling (Z-order) curve: near cells mostly get near positions."""
    parts = F.split(_c(cell), ":")

    def spread(number: Column) -> Column:
        """Put a zero bit between every two bits of a 31-bit number: its binary digits, read to the base of four."""
        return F.conv(F.bin(number), 4, 10).cast("long")

    q, r = (spread(parts.getItem(i).cast("long") + F.lit(1 << 30)) for i in (1, 2))
    return q.bitwiseOR(F.shiftleft(r, 1))

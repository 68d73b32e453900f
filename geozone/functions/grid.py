"""Hexagonal grid on the longitude/latitude plane.

Pointy-top hexagons in axial coordinates ``(q, r)``, resolutions 0 to 15, each
resolution's cells one seventh the area of the previous one's (the aperture-7
step of geodesic discrete global grids).  The edge length in degrees is::

    s(res) = 0.002 * 7 ** ((9 - res) / 2)

so a resolution-9 cell is about 0.1 square km at the latitude of a mid-latitude
city.  A cell's centre is ``(s*sqrt(3)*(q + r/2), 1.5*s*r)`` and its 64-bit id
packs the resolution with both axial coordinates::

    id = res * 2^56 + (q + 2^27) * 2^28 + (r + 2^27)

so ids of different resolutions never coincide.  Cells are not equal-area on
the sphere and do not nest; labels computed with them never depend on the grid.

``point_cell`` is plain arithmetic (``floor``, ``abs``, ``when``), so it stays
inside whole-stage code generation on the large trip side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geozone.functions.geometry import _col, finite

MIN_RES, MAX_RES = 0, 15
SQRT3 = math.sqrt(3.0)
OFFSET = 1 << 27
# margin (degrees) by which a cell is widened when deciding which edges touch
# it; far above rounding error of coordinates, far below any real feature
EPS = 1e-9


def check_resolution(res: int) -> int:
    """Reject a resolution outside 0..15 before any Spark work is planned."""
    if isinstance(res, bool) or not isinstance(res, int) or not MIN_RES <= res <= MAX_RES:
        raise ValueError(f"grid resolution must be an integer from {MIN_RES} to {MAX_RES}, got {res!r}")
    return res


def edge_length(res: int) -> float:
    """Hexagon edge length (centre to corner) in degrees."""
    return 0.002 * 7.0 ** ((9 - check_resolution(res)) / 2.0)


def cell_area(res: int) -> float:
    """Planar area of one cell in square degrees."""
    s = edge_length(res)
    return 1.5 * SQRT3 * s * s


def cell_id(q, r, res: int) -> Column:
    """Pack axial coordinates and the resolution into one bigint."""
    return (F.lit(res).cast("bigint") * F.lit(1 << 56)
            + (_col(q).cast("bigint") + F.lit(OFFSET)) * F.lit(1 << 28)
            + (_col(r).cast("bigint") + F.lit(OFFSET)))


def cell_q(cell) -> Column:
    return F.floor((_col(cell) % F.lit(1 << 56)) / F.lit(1 << 28)) - F.lit(OFFSET)


def cell_r(cell) -> Column:
    return (_col(cell) % F.lit(1 << 28)) - F.lit(OFFSET)


def cell_resolution(cell) -> Column:
    return F.floor(_col(cell) / F.lit(1 << 56)).cast("int")


def axial(x, y, res: int) -> tuple[Column, Column]:
    """Axial ``(q, r)`` of the cell holding a point, by cube rounding."""
    s = edge_length(res)
    x, y = _col(x), _col(y)
    qf = (x / SQRT3 - y / 3.0) / s
    rf = (y * (2.0 / 3.0)) / s
    tf = -qf - rf
    q, r, t = F.floor(qf + 0.5), F.floor(rf + 0.5), F.floor(tf + 0.5)
    dq, dr, dt = F.abs(q - qf), F.abs(r - rf), F.abs(t - tf)
    q_fix = F.when((dq > dr) & (dq > dt), -r - t).otherwise(q)
    r_fix = F.when((dq > dr) & (dq > dt), r).when(dr > dt, -q - t).otherwise(r)
    return q_fix, r_fix


def in_range(x, y) -> Column:
    x, y = _col(x), _col(y)
    return finite(x) & finite(y) & (x >= -180.0) & (x <= 180.0) & (y >= -90.0) & (y <= 90.0)


def point_cell(x, y, res: int) -> Column:
    """Cell id of a point; null for a null, NaN, infinite or out-of-range coordinate."""
    check_resolution(res)
    q, r = axial(x, y, res)
    return F.when(in_range(x, y), cell_id(q, r, res))


def cell_centre(q, r, res: int) -> tuple[Column, Column]:
    s = edge_length(res)
    q, r = _col(q), _col(r)
    return (F.lit(s * SQRT3) * (q + r / 2.0), F.lit(1.5 * s) * r)


def hexagon_vertices(cx: float, cy: float, s: float) -> list[tuple[float, float]]:
    """Corners of a pointy-top hexagon, counter-clockwise from the right-lower one."""
    w = s * SQRT3 / 2.0
    return [(cx + w, cy - s / 2.0), (cx + w, cy + s / 2.0), (cx, cy + s),
            (cx - w, cy + s / 2.0), (cx - w, cy - s / 2.0), (cx, cy - s)]


def edge_touches_cell(e: Column, cx: Column, cy: Column, res: int) -> Column:
    """Whether segment ``e`` meets the closed hexagon centred at ``(cx, cy)``,
    widened by ``EPS``.  Separating-axis test: the segment misses the hexagon
    exactly when one of the hexagon's three face normals or the segment's own
    normal separates them.  It never misses a real contact; a contact within
    ``EPS`` only costs an exact test later."""
    s = edge_length(res)
    w = s * SQRT3 / 2.0
    ax, ay = e["x1"] - cx, e["y1"] - cy
    bx, by = e["x2"] - cx, e["y2"] - cy
    lim = w + EPS
    sep = F.lit(False)
    for nx, ny in ((1.0, 0.0), (0.5, SQRT3 / 2.0), (-0.5, SQRT3 / 2.0)):
        pa, pb = ax * nx + ay * ny, bx * nx + by * ny
        sep = sep | (F.least(pa, pb) > lim) | (F.greatest(pa, pb) < -lim)
    mx, my = -(by - ay), bx - ax
    d = ax * mx + ay * my
    reach = F.greatest(F.abs(mx * w + my * (s / 2.0)), F.abs(mx * w - my * (s / 2.0)), F.abs(my * s))
    norm = F.sqrt(mx * mx + my * my)
    sep = sep | (F.abs(d) > reach + norm * EPS)
    return ~sep

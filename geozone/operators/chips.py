"""Chip shapes: each zone clipped to each border cell, as WKB.

:mod:`geozone.operators.tessellate` decides which cells a zone meets and which of them
are core; this module adds the shape that each chip stands for.  Core chips are the whole
hexagon.  For border chips a zone is first cut to its grid rows and then to the cells of
each row: every ring that comes near is clipped against the six half-planes of the hexagon
(Sutherland and Hodgman, *Reentrant Polygon Clipping*, 1974), shells and holes alike.
Clipping works on the edges of one zone in one row.

Clipping a concave ring can leave zero-width bridges along the cell border:
the area is exact, the shape may not be OGC-valid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozone.functions import grid
from geozone.functions import wkb as W
from geozone.operators import tessellate as T


def _hex(cx: float, cy: float, s: float) -> np.ndarray:
    return np.array(grid.hexagon_vertices(cx, cy, s))


def _clip_ring(xs: np.ndarray, ys: np.ndarray, hexagon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip one ring (open: last vertex not repeated) to a convex CCW polygon."""
    ring = list(zip(xs.tolist(), ys.tolist()))
    corners = hexagon.tolist()
    for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
        kept = []
        if ring:
            x, y = ring[-1]
            side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)  # >= 0: inside
        for u, v in ring:
            other = (bx - ax) * (v - ay) - (by - ay) * (u - ax)
            if (side >= 0) != (other >= 0):
                t = side / (side - other)
                kept.append((x + t * (u - x), y + t * (v - y)))
            if other >= 0:
                kept.append((u, v))
            x, y, side = u, v, other
        ring = kept
    return tuple(np.array(ring).reshape(-1, 2).T)


def _area(px: np.ndarray, py: np.ndarray) -> float:
    if len(px) < 3:
        return 0.0
    x0, y0 = px[0], py[0]
    x, y = px - x0, py - y0
    return 0.5 * abs(float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y)))


def row_rings(band: T.Band) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """Open rings, shell first, per polygon that one row's edges belong to.  Where edges
    are missing, the ring is out of the row for a while; a straight line stands for that."""
    g, ring, x1, y1, x2, y2 = band
    first = np.flatnonzero((np.diff(g, prepend=-1) != 0) | (np.diff(ring, prepend=-1) != 0))
    polygons: dict[int, list] = {}
    for a, b in zip(first, [*first[1:], len(g)]):
        gap = (x2[a:b] != np.roll(x1[a:b], -1)) | (y2[a:b] != np.roll(y1[a:b], -1))
        keep = np.stack([np.ones(b - a, bool), gap], axis=1).ravel()
        xs, ys = (np.stack([start[a:b], end[a:b]], axis=1).ravel()[keep] for start, end in ((x1, x2), (y1, y2)))
        polygons.setdefault(int(g[a]), []).append((int(ring[a]), xs, ys))
    # A polygon whose shell is not in the row has nothing there.
    return [[(xs, ys) for _, xs, ys in rings] for rings in polygons.values() if rings[0][0] == 0]


def _near(xs: np.ndarray, ys: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """The ring without the vertices that, like both their neighbours, are beyond one limit."""
    side = (xs > high).astype(np.int8) - (xs < low)
    keep = (side == 0) | (side != np.roll(side, 1)) | (side != np.roll(side, -1))
    return xs[keep], ys[keep]


def clip_to_cell(polygons, cx: float, cy: float, s: float) -> tuple[bytes | None, float]:
    """(WKB, area) of the part of some polygons within one hexagon."""
    hexagon = _hex(cx, cy, s)
    low, high = hexagon[:, 0].min(), hexagon[:, 0].max()
    total, points, ring_sizes, part_rings = 0.0, [], [], []
    for rings in polygons:
        kept = 0
        for hole, (xs, ys) in enumerate(rings):
            xs, ys = _clip_ring(*_near(xs, ys, low, high), hexagon)
            area = _area(xs, ys)
            if area > 0:
                total += -area if hole else area
                points.append(np.stack([np.append(xs, xs[0]), np.append(ys, ys[0])]))
                ring_sizes.append(len(xs) + 1)
                kept += 1
            elif not hole:
                break
        part_rings += [kept] if kept else []
    if total <= 0:
        return None, 0.0
    xs, ys = np.concatenate(points, axis=1)
    return W.encode("Polygon" if len(part_rings) == 1 else "MultiPolygon", xs, ys, ring_sizes, part_rings), total


def _hexagon_writer(s: float):
    """Makes the WKB of cells from their centres."""
    corners = np.array([*_hex(0.0, 0.0, s), _hex(0.0, 0.0, s)[0]])
    head = W.encode("Polygon", *corners.T, [7], [1])[:-corners.nbytes]
    return lambda centre: head + (corners + centre).astype("<f8").tobytes()


def _make_hex_udf(s: float):
    write = _hexagon_writer(s)

    @F.pandas_udf("binary")
    def hexagon(cx: pd.Series, cy: pd.Series) -> pd.Series:
        return pd.Series([write(centre) for centre in np.stack([cx, cy], axis=1)], dtype=object)
    return hexagon


def zone_chips(parts: list[list[list[tuple[float, float]]]], res: int) -> Iterator[tuple[int, bool, bytes]]:
    """(cell, is_core, WKB) of every chip of one zone, given as polygons of closed rings."""
    s = grid.edge_length(res)
    write, known = _hexagon_writer(s), res << 56
    rings = [(g, i, np.array(ring, dtype="f8").reshape(-1, 2)) for g, part in enumerate(parts) for i, ring in enumerate(part)]
    if not rings:
        return
    label = lambda k: np.concatenate([np.full(max(0, len(ring[2]) - 1), ring[k]) for ring in rings])
    ends = np.concatenate([np.concatenate([ring[:-1], ring[1:]], axis=1) for *_, ring in rings])
    zone = T.Band(label(0), label(1), *ends.T)
    low, high = np.minimum(zone.y1, zone.y2) - s - grid.EPS, np.maximum(zone.y1, zone.y2) + s + grid.EPS
    for r in range(int(np.ceil(low.min() / (1.5 * s))), int(np.floor(high.max() / (1.5 * s))) + 1):
        here = (low <= 1.5 * s * r) & (high >= 1.5 * s * r)
        if not here.any():
            continue
        band = T.Band(*(column[here] for column in zone))
        polygons = row_rings(band)
        border, first, last = T.row_cells(band, r, s)
        number = lambda q: known + ((q + grid.OFFSET) << 28) + r + grid.OFFSET
        centre = lambda q: (s * grid.SQRT3 * (q + r / 2), 1.5 * s * r)
        for q in border.tolist():
            shape, _ = clip_to_cell(polygons, *centre(q), s)
            if shape:
                yield number(q), False, shape
        for a, b in zip(first.tolist(), last.tolist()):
            for q in range(a, b + 1):
                yield number(q), True, write(centre(q))


def tessellate(zones: DataFrame, res: int, keys: list[str], geom_col: str = "geom") -> DataFrame:
    """Chips with shapes: ``keys..., cell, is_core, wkb, area``.

    ``zones`` holds one row per usable feature; ``keys`` must identify it.  Cells that a
    zone only touches are left out: every chip has a positive area."""
    cells = T.each_cell(T.cover(zones, res, keys, geom_col, shapes=True).where("is_core or wkb is not null"), res)
    hexagon = _make_hex_udf(grid.edge_length(res))(*grid.cell_centre(F.col("q"), F.col("r"), res))
    return cells.select(*keys, "cell", "is_core", F.coalesce("wkb", hexagon).alias("wkb"), F.coalesce("area", F.lit(grid.cell_area(res))).alias("area"))

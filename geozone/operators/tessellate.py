"""Tessellation: what each zone has in each cell of the grid.

The edges of all zones are dealt to the grid rows that they reach and then grouped by
zone and row.  So a zone with thousands of vertices is spread over many tasks, and no
step looks at a whole zone.  Within a row there are two kinds of cells:

* *border* cells are touched by an edge.  They follow from the edges, one by one.
* *core* cells lie wholly inside the zone.  Between two neighbouring border cells all
  cells are inside or all are outside, so a run of core cells is one entry with a first
  and a last cell, however fine the grid.

A border cell keeps the original edges that come near it, and beside them one thing about
all edges further right: at which heights a ray that leaves the cell to the right crosses
them an odd number of times.  Each such stretch is stored as an upright edge right of the
cell.  So containment is decided exactly as without a grid, with no seams and no rounded
vertices, and a cell's edges stay few however detailed the zone is elsewhere.

The edges of one zone in one row are worked on as numpy arrays, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import grid

EDGES = f"array<{G.EDGE}>"


class Band(NamedTuple):
    """Edges of one zone in one grid row, in the order of its rings."""

    g: np.ndarray     # polygon of the zone
    ring: np.ndarray  # 0: its shell; others: holes
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray


def _touching(ax, ay, bx, by, s: float) -> np.ndarray:
    """Whether segments meet the hexagon around (0, 0), widened by ``EPS``: no face normal
    of the hexagon and not the segment's own normal separates them."""
    w = s * grid.SQRT3 / 2.0
    apart = np.zeros(len(ax), dtype=bool)
    for nx, ny in ((1.0, 0.0), (0.5, grid.SQRT3 / 2.0), (-0.5, grid.SQRT3 / 2.0)):
        a, b = ax * nx + ay * ny, bx * nx + by * ny
        apart |= (np.minimum(a, b) > w + grid.EPS) | (np.maximum(a, b) < -w - grid.EPS)
    mx, my = ay - by, bx - ax
    reach = np.maximum(np.maximum(abs(mx * w + my * s / 2), abs(mx * w - my * s / 2)), abs(my * s))
    return ~(apart | (abs(ax * mx + ay * my) > reach + np.hypot(mx, my) * grid.EPS))


def _border_cells(band: Band, r: int, s: float) -> np.ndarray:
    """Sorted ``q`` of the row's cells that some edge touches."""
    step, cy = s * grid.SQRT3, 1.5 * s * r
    rise = band.y2 - band.y1
    slope = np.divide(band.x2 - band.x1, rise, out=np.zeros_like(rise), where=rise != 0)
    reach = s + grid.EPS
    ends = [x + (np.clip(y, cy - reach, cy + reach) - y) * slope for x, y in ((band.x1, band.y1), (band.x2, band.y2))]
    first = np.floor(np.minimum(*ends) / step - 0.5 - r / 2).astype(np.int64)
    count = np.ceil(np.maximum(*ends) / step + 0.5 - r / 2).astype(np.int64) - first + 1
    edge = np.repeat(np.arange(len(first)), count)
    q = first[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count)
    cx = step * (q + r / 2)
    touching = _touching(band.x1[edge] - cx, band.y1[edge] - cy, band.x2[edge] - cx, band.y2[edge] - cy, s)
    return np.unique(q[touching])


def _inside(band: Band, x: np.ndarray, y: float) -> np.ndarray:
    """Whether points of one height, none of them on an edge, are in some polygon."""
    rises = band.y2 > y
    meets = np.flatnonzero((band.y1 > y) != rises)
    if not len(meets):
        return np.zeros(len(x), dtype=bool)
    g, x1, y1, x2, y2 = (band[i][meets] for i in (0, 2, 3, 4, 5))
    left = ((x2 - x1) * (y - y1) - (y2 - y1) * (x[:, None] - x1) > 0) == rises[meets]
    return (np.add.reduceat(left, np.flatnonzero(np.diff(g, prepend=-1)), axis=1, dtype=np.int64) % 2 > 0).any(axis=1)


def row_cells(band: Band, r: int, s: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(border cells, first, last) of one row: each border cell, and each run of core cells."""
    border = _border_cells(band, r, s)
    first, last = border[:-1] + 1, border[1:] - 1
    runs = np.flatnonzero(first <= last)
    runs = runs[_inside(band, s * grid.SQRT3 * (first[runs] + r / 2), 1.5 * s * r)]
    return border, first[runs], last[runs]


def _cell_edges(band: Band, q: int, r: int, s: float) -> tuple[np.ndarray, ...]:
    """(g, x1, y1, x2, y2) of the edges near a cell, and upright ones for what is further
    right; edges of one polygon stay together."""
    w, cx, cy = s * grid.SQRT3 / 2.0, s * grid.SQRT3 * (q + r / 2), 1.5 * s * r
    left, right = np.minimum(band.x1, band.x2), np.maximum(band.x1, band.x2)
    near = (right >= cx - w - grid.EPS) & (left <= cx + w + grid.EPS)
    far = left > cx + w + grid.EPS
    # A ray crosses an edge between the heights of its ends.  Of all heights in order, it
    # meets an odd number of edges from the first to the second, from the third to the
    # fourth, and so on.
    g = np.concatenate([band.g[far], band.g[far]])
    height = np.clip(np.concatenate([band.y1[far], band.y2[far]]), cy - s - grid.EPS, cy + s + grid.EPS)
    order = np.lexsort((height, g))
    g, low, high = g[order][::2], height[order][::2], height[order][1::2]
    odd = low < high
    beyond = np.full(odd.sum(), cx + 2 * w)
    g = np.concatenate([band.g[near], g[odd]])
    order = np.argsort(g, kind="stable")
    columns = ((band.x1, beyond), (band.y1, low[odd]), (band.x2, beyond), (band.y2, high[odd]))
    return g[order], *(np.concatenate([own[near], more])[order] for own, more in columns)


def cover(zones: DataFrame, res: int, keys: list[str], geom_col: str = "geom", shapes: bool = False) -> DataFrame:
    """``keys..., r, first, last, is_core, box, edges``: one row per border cell (with
    first = last) and per run of core cells of a zone, in grid row ``r``.

    ``zones`` has one row per usable feature.  ``edges`` is empty for core cells, ``box``
    is the zone's extent.  With ``shapes`` there are also ``wkb`` and ``area`` of each
    border cell's part of the zone, null where the zone only touches the cell."""
    from geozone.operators.chips import clip_to_cell, row_rings

    s, h = grid.edge_length(res), 1.5 * grid.edge_length(res)
    count = F.greatest(F.size("points") - 1, F.lit(0))
    edges = F.zip_with(F.slice("points", 1, count), F.slice("points", 2, count), lambda a, b: F.struct(
        a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")))
    edges = (zones.select(*keys, G.bounding_box(F.col(geom_col)).alias("box"), F.col(geom_col)["parts"].alias("parts"))
             .select(*keys, "box", F.posexplode("parts").alias("g", "rings"))
             .select(*keys, "box", "g", F.posexplode("rings").alias("ring", "points"))
             .select(*keys, "box", "g", "ring", F.posexplode(edges).alias("i", "e")))
    tasks = int(zones.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work
    low, high = F.least("e.y1", "e.y2") - (s + grid.EPS), F.greatest("e.y1", "e.y2") + (s + grid.EPS)
    edge = F.struct(F.col("g").cast("bigint").alias("g"), "ring", "i", "e.x1", "e.y1", "e.x2", "e.y2")
    rows = (edges.withColumn("r", F.explode(F.sequence(F.ceil(low / h), F.floor(high / h)))).repartition(tasks, *keys, "r").groupBy(*keys, "r")
            .agg(F.first("box").alias("box"), F.array_sort(F.collect_list(edge)).alias("band")))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["band"].offsets.to_numpy()
            columns = batch["band"].values
            columns = [columns.field(name).to_numpy(zero_copy_only=False) for name in Band._fields]
            source, first, last, core, found, parts = [], [], [], [], [], []
            for i, r in enumerate(batch["r"].to_pylist()):
                band = Band(*(c[offsets[i]:offsets[i + 1]] for c in columns))
                border, begin, end = row_cells(band, r, s)
                source += [i] * (len(border) + len(begin))
                first += [border, begin]
                last += [border, end]
                core += [np.zeros(len(border), bool), np.ones(len(begin), bool)]
                found += [_cell_edges(band, q, r, s) for q in border.tolist()] + [(np.empty(0),) * 5] * len(begin)
                if shapes:
                    polygons = row_rings(band)
                    parts += [clip_to_cell(polygons, s * grid.SQRT3 * (q + r / 2), h * r, s) for q in border.tolist()] + [(None, None)] * len(begin)
            if not source:
                continue
            ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
            g, *ordinates = (np.concatenate(c) for c in zip(*found))
            flat = pa.StructArray.from_arrays([pa.array(g.astype(np.int64)), *map(pa.array, ordinates)], ["g", "x1", "y1", "x2", "y2"])
            out = {c: batch[c].take(pa.array(source)) for c in (*keys, "r")}
            out |= {"first": pa.array(np.concatenate(first)), "last": pa.array(np.concatenate(last)), "is_core": pa.array(np.concatenate(core)),
                    "box": batch["box"].take(pa.array(source)), "edges": pa.ListArray.from_arrays(pa.array(ends), flat)}
            if shapes:
                out |= {"wkb": pa.array([p[0] for p in parts], pa.binary()), "area": pa.array([p[1] for p in parts], pa.float64())}
            yield pa.RecordBatch.from_pydict(out)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys, "r").schema]
    fields += ["first bigint", "last bigint", "is_core boolean", f"box {rows.schema['box'].dataType.simpleString()}", f"edges {EDGES}"]
    return rows.mapInArrow(cells, ", ".join(fields + ["wkb binary", "area double"] * shapes))


def each_cell(cover: DataFrame, res: int) -> DataFrame:
    """One row per cell: runs of :func:`cover` taken apart, with ``q`` and ``cell``."""
    cells = cover.withColumn("q", F.explode(F.sequence("first", "last"))).drop("first", "last")
    return cells.withColumn("cell", grid.cell_id(F.col("q"), F.col("r"), res))

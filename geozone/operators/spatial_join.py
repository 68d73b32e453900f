"""Point-in-zone joins.

The indexed join follows the plan a spatial index gives on any SQL engine:

1. tessellate the zone table (:mod:`geozone.operators.tessellate`) and fold it into two
   lookup tables: the border chips of each grid cell, and the runs of core cells of each
   grid row;
2. compute each point's cell with plain arithmetic;
3. equi-join the points to both lookup tables (broadcast hash joins when their measured
   sizes allow, else shuffled joins in which hot cells are split);
4. keep the border chips whose edges hold the point strictly inside, and the runs that
   the point's cell is part of.

Every point meets at most one row of each table, so step 3 never multiplies the large
side; matches come back as an array column that callers explode, count or
reduce to distinct labels as their query needs.  Nothing on the point side
leaves the JVM.

The unindexed join answers the same question with no grid at all, from the exact test over
every edge that a zone has at the point's height.  It is the yardstick for the indexed join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import grid
from geozone.operators import tessellate as T
from geozone.operators.lookup import HOT_ROWS, lookup_join

# Largest lookup table (estimated bytes) that is broadcast to every executor.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


@dataclass
class ZoneIndex:
    """Lookup tables of zone chips at one resolution."""

    chips: DataFrame          # see tessellate.cover; persisted
    res: int
    payload: tuple[str, ...]
    estimated_bytes: int
    broadcast: bool
    hot_rows: int = HOT_ROWS

    @classmethod
    def build(cls, zones: DataFrame, res: int = 9, payload: tuple[str, ...] = ("feature_id", "zone"), geom_col: str = "geom",
              broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, hot_rows: int = HOT_ROWS) -> "ZoneIndex":
        """Tessellate usable ``zones`` (one row per polygonal feature) at ``res``.

        ``payload`` columns are carried on every chip and come back with each match; they
        must tell features apart.  The chips are persisted and measured once, and
        broadcast only when their estimated size is under ``broadcast_limit``."""
        chips = T.cover(zones, res, list(payload), geom_col).persist(StorageLevel.MEMORY_AND_DISK)
        rows, edges = chips.agg(F.count("*"), F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()
        size = (112 + 16 * len(payload)) * rows + 48 * edges
        return cls(chips, res, tuple(payload), size, size <= broadcast_limit, hot_rows)

    def release(self) -> None:
        """Give back the memory of the chips, once no result will be computed from them."""
        self.chips.unpersist()

    def _candidates(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add ``__cell``, the cell's border chips ``__border`` and the core runs ``__core``
        that the cell is part of; null for none."""
        q, r = grid.axial(x, y, self.res)
        inside = grid.in_range(x, y)
        border = (self.chips.where("not is_core").groupBy(grid.cell_id(F.col("first"), F.col("r"), self.res).alias("__cell"))
                  .agg(F.collect_list(F.struct(*self.payload, "box", "edges")).alias("__border")))
        core = (self.chips.where("is_core").groupBy(F.col("r").alias("__row"))
                .agg(F.collect_list(F.struct(*self.payload, "first", "last")).alias("__runs")))
        found = points.withColumns({"__cell": grid.point_cell(x, y, self.res), "__row": F.when(inside, r.cast("bigint")),
                                    "__q": F.when(inside, q.cast("bigint"))})
        found = lookup_join(found, "__cell", border, self.broadcast, self.hot_rows)
        found = lookup_join(found, "__row", core, self.broadcast, self.hot_rows)
        here = F.filter("__runs", lambda run: (run["first"] <= F.col("__q")) & (F.col("__q") <= run["last"]))
        return found.withColumn("__core", here).drop("__row", "__q", "__runs")

    def locate(self, points: DataFrame, x: str, y: str, out: str = "zones", on_edge: str | None = None) -> DataFrame:
        """Add ``out``: every zone (its payload) that strictly contains the point
        ``(x, y)``; an empty array for points in no zone.  All point rows are kept.  With
        ``on_edge``, also add a flag telling whether the point lies on an edge or vertex
        of some zone."""
        px, py = F.col(x), F.col(y)
        near = lambda c: ((px >= c["box"]["min_x"]) & (px <= c["box"]["max_x"]) & (py >= c["box"]["min_y"]) & (py <= c["box"]["max_y"]))
        found = self._candidates(points, x, y)
        fields = self.chips.select(*self.payload).schema
        zone = lambda c: F.struct(*(c[p].alias(p) for p in self.payload))
        none = F.array().cast("array<struct<" + ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in fields) + ">>")
        held = F.filter("__border", lambda c: near(c) & G.strictly_inside(c["edges"], px, py))
        found = found.withColumn(out, F.concat(*(F.coalesce(F.transform(c, zone), none) for c in (held, F.col("__core")))))
        if on_edge:
            touches = F.exists("__border", lambda c: near(c) & G.on_any_edge(c["edges"], px, py))
            found = found.withColumn(on_edge, F.coalesce(touches, F.lit(False)))
        return found.drop("__cell", "__border", "__core")

    def candidate_pairs(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Pair every point with every chip of its cell, before any containment test.
        Adds ``cell`` and the chip's payload, ``is_core`` and ``edges``."""
        chip = lambda core: lambda c: F.struct(*(c[p].alias(p) for p in self.payload), F.lit(core).alias("is_core"),
                                               (F.array().cast(T.EDGES) if core else c["edges"]).alias("edges"))
        kind = F.transform("__border", chip(False))
        pairs = F.concat(F.coalesce(kind, F.array()), F.coalesce(F.transform("__core", chip(True)), F.array()))
        found = self._candidates(points, x, y).withColumn("__chip", F.explode(pairs))
        return found.select(*points.columns, F.col("__cell").alias("cell"), "__chip.*")


def refine(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Keep candidate pairs whose chip is core or strictly contains the point."""
    return pairs.where(F.col("is_core") | G.strictly_inside(F.col("edges"), F.col(x), F.col(y)))


def labels(matches, field: str = "zone") -> Column:
    """Distinct non-null values of one payload field of a match array."""
    return F.array_distinct(F.filter(F.transform(matches if not isinstance(matches, str) else F.col(matches),
                                                 lambda m: m[field]), lambda v: v.isNotNull()))


def unindexed_join(points: DataFrame, x: str, y: str, zones: DataFrame, payload: tuple[str, ...] = ("zone",),
                   geom_col: str = "geom", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Label points with every zone strictly containing them, without a grid.

    Only the edges at a point's own height tell whether a zone holds it.  So the edges of
    each zone are dealt to strips of latitude, as high as an edge is on average: an edge is
    then in about two strips, and a point is compared with the few edges of its own strip.
    The strips are broadcast if they are small, and else joined by a shuffle.  One row per
    (point row, containing zone); points in no zone are dropped.
    """
    e = F.col("__e")
    edges = (zones.select(*payload, F.monotonically_increasing_id().alias("__zone"), G.polygon_edges(F.col(geom_col), F.lit(0)).alias("__all"))
             .withColumn("__e", F.explode("__all")).drop("__all"))
    low, high = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    count, south, north, rise = edges.agg(F.count("*"), F.min(low), F.max(high), F.sum(high - low)).first()
    height = (rise or 0.0) / (count or 1) or 1.0
    # rising latitudes never give falling strips, however they are rounded
    strip = lambda c: F.floor((c - F.lit(south)) / height)
    strips = (edges.withColumn("__strip", F.explode(F.sequence(strip(low), strip(high)))).groupBy("__zone", "__strip")
              .agg(*(F.first(p).alias(p) for p in payload), F.min(F.least(e["x1"], e["x2"])).alias("__west"),
                   F.max(F.greatest(e["x1"], e["x2"])).alias("__east"), F.array_sort(F.collect_list(e)).alias("__edges")))
    px, py = F.col(x), F.col(y)
    pts = points.where(G.finite(px) & G.finite(py) & (py > F.lit(south)) & (py < F.lit(north))).withColumn("__at", strip(py))
    # one condition, cheap range test first: a separate filter would be pushed
    # into the join ahead of the range test and run the edge scan for every pair
    cond = ((F.col("__at") == F.col("__strip")) & (px > F.col("__west")) & (px < F.col("__east"))
            & G.strictly_inside(F.col("__edges"), px, py))
    strips = F.broadcast(strips) if 300 * count <= broadcast_limit else strips.hint("merge")
    return pts.join(strips, cond, "inner").drop("__at", "__strip", "__zone", "__west", "__east", "__edges")

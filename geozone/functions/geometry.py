"""Geometry columns built only from Spark's own expressions.

A geometry in flight is one struct column::

    struct<type: string,
           parts: array<array<array<struct<x: double, y: double>>>>>

``parts`` nests part > ring > vertex.  A Polygon has one part whose first ring
is the shell and whose other rings are holes; a MultiPolygon has one part per
polygon; a Point is ``[[[v]]]`` and a LineString ``[[[v1, v2, ...]]]``.
Positions keep only their first two numbers (longitude, latitude).

Everything here returns a ``Column`` and runs inside the JVM: parsing uses
``from_json``, text uses ``concat``/``array_join`` and measures use the
higher-order functions ``transform``, ``zip_with`` and ``aggregate``.  Nothing
leaves for Python, so Catalyst can prune, fold and pipeline these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX = "struct<x: double, y: double>"
PARTS = f"array<array<array<{VERTEX}>>>"
GEOMETRY = f"struct<type: string, parts: {PARTS}>"

POLYGONAL = ("Polygon", "MultiPolygon")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _vertex(v: Column) -> Column:
    return F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))


def _ring_of(ring: Column) -> Column:
    return F.transform(ring, _vertex)


# --------------------------------------------------------------------------
# construction
# --------------------------------------------------------------------------

def make_point(x, y) -> Column:
    """Point geometry from two coordinate columns; null unless both are finite."""
    x, y = _col(x), _col(y)
    v = F.struct(x.alias("x"), y.alias("y"))
    return F.when(finite(x) & finite(y),
                  F.struct(F.lit("Point").alias("type"),
                           F.array(F.array(F.array(v))).alias("parts")))


def make_line(*points) -> Column:
    """LineString through point geometries in the given order; null if any is null."""
    verts = [_col(p)["parts"][0][0][0] for p in points]
    ok = F.lit(True)
    for p in points:
        ok = ok & _col(p).isNotNull()
    return F.when(ok, F.struct(F.lit("LineString").alias("type"),
                               F.array(F.array(F.array(*verts))).alias("parts")))


def point_x(g) -> Column:
    return _col(g)["parts"][0][0][0]["x"]


def point_y(g) -> Column:
    return _col(g)["parts"][0][0][0]["y"]


# --------------------------------------------------------------------------
# GeoJSON
# --------------------------------------------------------------------------

def geojson_raw(text) -> Column:
    """Parse GeoJSON geometry text to ``struct<type, coords>`` with all numbers kept.

    ``coords`` is ``array<array<array<array<double>>>>`` (part > ring > position >
    numbers), so positions with a third number can still be seen.  Polygon and
    MultiPolygon both parse to numbers; an empty coordinate array gives no parts.
    """
    g = F.from_json(_col(text), "type string, coordinates string")
    t, c = g["type"], g["coordinates"]
    poly = F.from_json(c, "array<array<array<double>>>")
    multi = F.from_json(c, "array<array<array<array<double>>>>")
    line = F.from_json(c, "array<array<double>>")
    pt = F.from_json(c, "array<double>")
    coords = (F.when(t == "Polygon", F.filter(F.array(poly), lambda p: F.size(p) > 0))
              .when(t == "MultiPolygon", multi)
              .when(t == "LineString", F.filter(F.array(F.array(line)), lambda p: F.size(p[0]) > 0))
              .when(t == "Point", F.filter(F.array(F.array(F.array(pt))), lambda p: F.size(p[0][0]) > 0)))
    return F.when(_col(text).isNotNull(), F.struct(t.alias("type"), coords.alias("coords")))


def raw_to_geometry(raw) -> Column:
    """Drop every number after the second from a :func:`geojson_raw` value."""
    raw = _col(raw)
    parts = F.transform(raw["coords"], lambda p: F.transform(p, _ring_of))
    return F.when(raw.isNotNull() & raw["type"].isNotNull(),
                  F.struct(raw["type"].alias("type"), parts.alias("parts")))


def geometry_from_geojson(text) -> Column:
    """GeoJSON geometry text to a geometry struct (first two numbers per position)."""
    return raw_to_geometry(geojson_raw(text))


def _fmt_json_num(c: Column) -> Column:
    return c.cast("string")


def geometry_to_geojson(g) -> Column:
    """Geometry struct to GeoJSON text, numbers written as numbers."""
    g = _col(g)
    t = g["type"]
    pos = lambda v: F.concat(F.lit("["), _fmt_json_num(v["x"]), F.lit(","), _fmt_json_num(v["y"]), F.lit("]"))
    ring = lambda r: F.concat(F.lit("["), F.array_join(F.transform(r, pos), ","), F.lit("]"))
    poly = lambda p: F.concat(F.lit("["), F.array_join(F.transform(p, ring), ","), F.lit("]"))
    coords = (F.when(t == "Point", pos(g["parts"][0][0][0]))
              .when(t == "LineString", ring(g["parts"][0][0]))
              .when(t == "Polygon", F.coalesce(F.get(F.transform(g["parts"], poly), 0), F.lit("[]")))
              .when(t == "MultiPolygon", F.concat(F.lit("["), F.array_join(F.transform(g["parts"], poly), ","), F.lit("]"))))
    return F.concat(F.lit('{"type":"'), t, F.lit('","coordinates":'), coords, F.lit("}"))


# --------------------------------------------------------------------------
# structure and validity
# --------------------------------------------------------------------------

def _rings(g: Column) -> Column:
    return F.flatten(g["parts"])


def ring_ok(r: Column) -> Column:
    """A ring is usable when it has four or more positions and is closed."""
    n = F.size(r)
    first, last = F.get(r, 0), F.get(r, n - 1)
    return ((n >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])
            & F.forall(r, lambda v: finite(v["x"]) & finite(v["y"])))


def is_polygonal(g) -> Column:
    """Polygon or MultiPolygon with at least one ring, every part holding a
    ring and every ring closed with four or more positions."""
    g = _col(g)
    return F.coalesce(
        g["type"].isin(*POLYGONAL)
        & (F.size(_rings(g)) > 0)
        & F.forall(g["parts"], lambda p: F.size(p) > 0)
        & F.forall(_rings(g), ring_ok),
        F.lit(False))


def n_parts(g) -> Column:
    g = _col(g)
    return F.when(g.isNotNull(), F.size(g["parts"]))


def n_rings(g) -> Column:
    g = _col(g)
    return F.when(g["type"] == "Point", F.lit(0)).when(g.isNotNull(), F.size(_rings(g)))


def n_vertices(g) -> Column:
    g = _col(g)
    return F.when(g.isNotNull(), F.aggregate(_rings(g), F.lit(0), lambda acc, r: acc + F.size(r)))


def has_extra_dimensions(raw) -> Column:
    """True when a position of a :func:`geojson_raw` value has more than two numbers."""
    raw = _col(raw)
    return F.coalesce(F.exists(F.flatten(F.flatten(raw["coords"])), lambda v: F.size(v) > 2), F.lit(False))


# --------------------------------------------------------------------------
# Well-Known Text
# --------------------------------------------------------------------------

def fmt_number(c) -> Column:
    """Shortest text that reads back to the same double, without a trailing ``.0``."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def _wkt_vertex(v: Column) -> Column:
    return F.concat(fmt_number(v["x"]), F.lit(" "), fmt_number(v["y"]))


def _wkt_ring(r: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(r, _wkt_vertex), ", "), F.lit(")"))


def _wkt_poly(p: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(p, _wkt_ring), ", "), F.lit(")"))


def geometry_to_wkt(g) -> Column:
    """OGC WKT of a geometry.  Null for a null or empty geometry and for a
    Polygon or MultiPolygon with a ring that is open or shorter than four."""
    g = _col(g)
    t = g["type"]
    parts = g["parts"]
    nonempty = F.size(parts) > 0
    text = (F.when(t == "Point", F.concat(F.lit("POINT ("), _wkt_vertex(parts[0][0][0]), F.lit(")")))
            .when(t == "LineString", F.concat(F.lit("LINESTRING "), _wkt_ring(parts[0][0])))
            .when((t == "Polygon") & is_polygonal(g), F.concat(F.lit("POLYGON "), _wkt_poly(parts[0])))
            .when((t == "MultiPolygon") & is_polygonal(g),
                  F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, _wkt_poly), ", "), F.lit(")"))))
    return F.when(g.isNotNull() & nonempty, text)


def wkt_type(wkt) -> Column:
    """Upper-case type keyword a WKT text starts with."""
    return F.nullif(F.upper(F.regexp_extract(_col(wkt), r"^\s*([A-Za-z]+)", 1)), F.lit(""))


_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_WKT_TYPES = {"POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon", "MULTIPOLYGON": "MultiPolygon"}


def geometry_from_wkt(wkt) -> Column:
    """Read WKT into a geometry struct.

    Any spacing and exponent notation is accepted, and a third or fourth number
    per position is dropped.  Coordinates are rewritten into a JSON array of
    strings, parsed with ``from_json`` and cast to double, so every number reads
    back exactly as Java's ``Double.parseDouble`` would read it.
    """
    wkt = _col(wkt)
    kw = wkt_type(wkt)
    body = F.regexp_replace(wkt, r"(?i)^\s*[a-z]+(\s+(zm|z|m))?\s*", "")
    js = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})(\s+{_NUM})*", '["$1","$2"]')
    js = F.translate(js, "()", "[]")
    empty = F.upper(F.trim(body)) == "EMPTY"
    cast_ring = lambda r: F.transform(r, lambda v: F.struct(F.get(v, 0).try_cast("double").alias("x"),
                                                           F.get(v, 1).try_cast("double").alias("y")))
    pt = F.get(F.from_json(js, "array<array<string>>"), 0)
    line = F.from_json(js, "array<array<string>>")
    poly = F.from_json(js, "array<array<array<string>>>")
    multi = F.from_json(js, "array<array<array<array<string>>>>")
    typed_empty = F.filter(F.array(F.array(cast_ring(F.array(pt)))), lambda p: F.lit(False))
    parts = (F.when(empty, typed_empty)
             .when(kw == "POINT", F.array(F.array(cast_ring(F.array(pt)))))
             .when(kw == "LINESTRING", F.array(F.array(cast_ring(line))))
             .when(kw == "POLYGON", F.array(F.transform(poly, cast_ring)))
             .when(kw == "MULTIPOLYGON", F.transform(multi, lambda p: F.transform(p, cast_ring))))
    t = F.when(kw == "POINT", "Point").when(kw == "LINESTRING", "LineString") \
        .when(kw == "POLYGON", "Polygon").when(kw == "MULTIPOLYGON", "MultiPolygon")
    return F.when(wkt.isNotNull() & t.isNotNull() & parts.isNotNull(),
                  F.struct(t.alias("type"), parts.alias("parts")))


# --------------------------------------------------------------------------
# measures (planar, in degrees)
# --------------------------------------------------------------------------

def _edge_terms(r: Column, f) -> Column:
    n = F.size(r)
    return F.zip_with(F.slice(r, 1, F.greatest(n - 1, F.lit(0))),
                      F.slice(r, 2, F.greatest(n - 1, F.lit(0))), f)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def ring_signed_area(r: Column) -> Column:
    """Shoelace area of a closed ring, taken relative to its first vertex."""
    x0, y0 = F.get(r, 0)["x"], F.get(r, 0)["y"]
    terms = _edge_terms(r, lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))
    return _sum(terms) / 2.0


def polygon_area(g) -> Column:
    """Shell area less hole areas, summed over parts; ring direction is ignored."""
    g = _col(g)
    part_area = lambda p: F.aggregate(
        F.transform(p, lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r))).otherwise(-F.abs(ring_signed_area(r)))),
        F.lit(0.0), lambda acc, v: acc + v)
    polys = F.when(g["type"].isin(*POLYGONAL), _sum(F.transform(g["parts"], part_area))).otherwise(F.lit(0.0))
    return F.when(g.isNotNull(), polys)


def ring_length(r: Column) -> Column:
    return _sum(_edge_terms(r, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"])))


def geometry_length(g) -> Column:
    """Length of a line, or perimeter of all rings of a polygon; 0 for a point."""
    g = _col(g)
    total = _sum(F.transform(_rings(g), ring_length))
    return F.when(g.isNotNull(), F.when(g["type"] == "Point", F.lit(0.0)).otherwise(total))


def _all_vertices(g: Column) -> Column:
    return F.flatten(_rings(g))


def bounding_box(g) -> Column:
    """``struct<min_x, max_x, min_y, max_y>`` over every position."""
    v = _all_vertices(_col(g))
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


# --------------------------------------------------------------------------
# edges and containment
# --------------------------------------------------------------------------

EDGE = "struct<g: bigint, x1: double, y1: double, x2: double, y2: double>"


def polygon_edges(g, group_base) -> Column:
    """Every edge of every ring as ``array<struct<g, x1, y1, x2, y2>>``.

    ``g`` is ``group_base + part index``: all rings of one polygon share it, so
    containment can be judged per polygon (inside its shell, outside its holes).
    Edges of one polygon are contiguous in the array.
    """
    g = _col(g)
    base = _col(group_base).cast("bigint")
    ring_edges = lambda r, gid: _edge_terms(
        r, lambda a, b: F.struct(gid.alias("g"), a["x"].alias("x1"), a["y"].alias("y1"),
                                 b["x"].alias("x2"), b["y"].alias("y2")))
    return F.flatten(F.transform(
        g["parts"], lambda p, i: F.flatten(F.transform(p, lambda r: ring_edges(r, base + i)))))


# Closer to an edge's line than this, rounded doubles may tell the wrong side.
_DOUBTFUL = 1e-9


def _cross(e: Column, px: Column, py: Column) -> Column:
    """Above 0 when the point is left of the directed edge, 0 when on its line.

    Where doubles leave doubt, the coordinates are compared as the decimal numbers that
    they were written as.  That is exact for up to 13 decimals."""
    def side(x1, y1, x2, y2, x, y):
        return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)

    ends = [e["x1"], e["y1"], e["x2"], e["y2"], px, py]
    rounded = side(*ends)
    exact = side(*(c.try_cast("decimal(17,13)") for c in ends)).cast("double")
    return F.when(F.abs(rounded) < _DOUBTFUL, F.coalesce(exact, rounded)).otherwise(rounded)


# Both tests below look at the side last, since few edges are near enough to need it.

def _on_edge(e: Column, c: Column, px: Column, py: Column) -> Column:
    return ((py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"])) & (c == 0))


def _crosses_right(e: Column, c: Column, py: Column) -> Column:
    # the rightward ray from the point crosses the edge (half-open in y)
    up, down = e["y1"] <= py, e["y2"] <= py
    return ((e["y1"] > py) & down & (c < 0)) | (up & (e["y2"] > py) & (c > 0))


def strictly_inside(edges, px, py) -> Column:
    """True when the point is strictly inside at least one polygon of ``edges``.

    One pass of ``aggregate`` over the edges keeps, per polygon (edge group
    ``g``), the parity of the crossings of a rightward ray and whether the point
    sits on one of its edges.  A polygon holds the point when the parity is odd
    and the point is on none of its edges, so boundary points are outside and
    points in holes are outside.  Only edges that can meet the rightward ray
    need to be supplied; others are sorted out first, as most are.
    """
    px, py = _col(px), _col(py)
    edges = F.filter(_col(edges), lambda e: ((e["y1"] <= py) | (e["y2"] <= py)) & ((e["y1"] >= py) | (e["y2"] >= py))
                     & ((e["x1"] >= px) | (e["x2"] >= px)))
    init = F.struct(F.lit(None).cast("bigint").alias("g"), F.lit(False).alias("odd"),
                    F.lit(False).alias("on"), F.lit(False).alias("hit"))

    def step(acc, e):
        new = ~F.coalesce(acc["g"] == e["g"], F.lit(False))
        hit = acc["hit"] | (new & acc["odd"] & ~acc["on"])
        odd0 = F.when(new, F.lit(False)).otherwise(acc["odd"])
        on0 = F.when(new, F.lit(False)).otherwise(acc["on"])
        c = _cross(e, px, py)
        return F.struct(e["g"].alias("g"), (odd0 != _crosses_right(e, c, py)).alias("odd"),
                        (on0 | _on_edge(e, c, px, py)).alias("on"), hit.alias("hit"))

    return F.aggregate(edges, init, step, lambda acc: acc["hit"] | (acc["odd"] & ~acc["on"]))


def on_any_edge(edges, px, py) -> Column:
    """True when the point lies on some edge or vertex."""
    px, py = _col(px), _col(py)
    return F.exists(_col(edges), lambda e: _on_edge(e, _cross(e, px, py), px, py))


_POINT_RE = rf"^\s*POINT\s*(?:Z|M|ZM)?\s*\(\s*({_NUM})\s+({_NUM})(?:\s+{_NUM})*\s*\)\s*$"


def point_wkt(x, y) -> Column:
    """``POINT (x y)`` text of two coordinate columns; null unless both are finite."""
    x, y = _col(x), _col(y)
    return F.when(finite(x) & finite(y), F.concat(F.lit("POINT ("), fmt_number(x), F.lit(" "), fmt_number(y), F.lit(")")))


def line_wkt(x1, y1, x2, y2) -> Column:
    """Two-point ``LINESTRING`` text; null unless all four coordinates are finite."""
    cols = [_col(c) for c in (x1, y1, x2, y2)]
    ok = finite(cols[0]) & finite(cols[1]) & finite(cols[2]) & finite(cols[3])
    return F.when(ok, F.concat(F.lit("LINESTRING ("), fmt_number(cols[0]), F.lit(" "), fmt_number(cols[1]), F.lit(", "),
                               fmt_number(cols[2]), F.lit(" "), fmt_number(cols[3]), F.lit(")")))


def point_wkt_x(wkt) -> Column:
    """Longitude of a ``POINT`` WKT text (one regular expression, no JSON step)."""
    return F.nullif(F.regexp_extract(F.upper(_col(wkt)), _POINT_RE, 1), F.lit("")).try_cast("double")


def point_wkt_y(wkt) -> Column:
    return F.nullif(F.regexp_extract(F.upper(_col(wkt)), _POINT_RE, 2), F.lit("")).try_cast("double")

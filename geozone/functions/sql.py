"""Geometry, grid and tessellation functions callable from Spark SQL.

:func:`register` creates session-scoped SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN <expression>``).  Their bodies are SQL expressions over
Spark's built-in functions, so a query written purely in SQL plans like the
DataFrame jobs and nothing runs in Python.  A SQL function cannot be called on
a lambda variable inside another function's body, so each body is generated
self-contained from the small text builders below.  Only ``zone_chips`` is a Python
function, as Spark has no expression for the bytes of a number; it is for zones, and is
used as ``FROM zones, LATERAL zone_chips(shape, 9) AS chip``.

=====================================  =============================================
``st_geomfromgeojson(text)``           GeoJSON geometry text -> geometry struct
``st_geomfromwkt(text)``               Polygon / MultiPolygon WKT -> geometry struct
``st_astext(geometry)``                geometry -> WKT (null for open or short rings)
``st_ispolygonal(geometry)``           Polygon/MultiPolygon with closed rings of 4+
``st_point(x, y)``                     WKT point, null unless both are finite
``st_x(wkt)``, ``st_y(wkt)``           coordinates of a WKT point
``st_makeline(p1, p2)``                two-point WKT LINESTRING of two WKT points
``st_edges(geometry)``                 every ring edge, grouped per polygon
``st_area(geometry)``                  planar area, holes taken off; 0 for points
``st_length(geometry)``                planar length of all rings; 0 for points
``st_contains_edges(edges, x, y)``     strictly inside some polygon of ``edges``
``grid_cell(x, y, res)``               hexagonal cell id, the grid of the DataFrame jobs
``grid_rows(edges, res)``              grid rows that edges meet: ``{r, band}``, band the row's edges
``grid_row_chips(r, band, res)``       chips of one grid row: ``{cell, is_core, edges}``
``zone_chips(geometry, res)``          table function: a zone's cells, whether each is wholly
                                       inside, and the zone's part of it as Well-Known Binary
=====================================  =============================================
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from geozone.functions import grid
from geozone.functions.geometry import EDGE, GEOMETRY

SQRT3 = repr(math.sqrt(3.0))
EPS = repr(grid.EPS)
CHIP = f"struct<cell: bigint, is_core: boolean, edges: array<{EDGE}>>"
_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT_RE = rf"^\s*POINT\s*(?:Z|M|ZM)?\s*\(\s*({_NUM})\s+({_NUM})(?:\s+{_NUM})*\s*\)\s*$"


def lit(s: str) -> str:
    """A SQL string literal holding ``s`` exactly."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def num(v: str) -> str:
    return f"regexp_replace(cast({v} AS STRING), {lit(r'\.0$')}, '')"


def finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) != double('infinity'))"


def point_coord(wkt: str, i: int) -> str:
    return f"try_cast(nullif(regexp_extract(upper({wkt}), {lit(_POINT_RE)}, {i}), '') AS DOUBLE)"


def edge_len(res: str) -> str:
    return f"(0.002D * pow(7D, ({res} - 0) * -0.5D + 4.5D))"


def cross(e: str, px: str, py: str) -> str:
    return f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"


def contains(edges: str, px: str, py: str, acc: str = "acc", e: str = "e") -> str:
    """Per-polygon even-odd ray cast; points on an edge are outside."""
    same = f"coalesce({acc}.g = {e}.g, false)"
    c = cross(e, px, py)
    crosses = (f"((({e}.y1 > {py}) AND ({e}.y2 <= {py}) AND {c} < 0) OR "
               f"(({e}.y1 <= {py}) AND ({e}.y2 > {py}) AND {c} > 0))")
    on = (f"({c} = 0 AND {px} >= least({e}.x1, {e}.x2) AND {px} <= greatest({e}.x1, {e}.x2) "
          f"AND {py} >= least({e}.y1, {e}.y2) AND {py} <= greatest({e}.y1, {e}.y2))")
    return (f"aggregate({edges}, named_struct('g', cast(NULL AS BIGINT), 'odd', false, 'on', false, 'hit', false), "
            f"({acc}, {e}) -> named_struct('g', {e}.g, "
            f"'odd', (CASE WHEN {same} THEN {acc}.odd ELSE false END) != {crosses}, "
            f"'on', (CASE WHEN {same} THEN {acc}.on ELSE false END) OR {on}, "
            f"'hit', {acc}.hit OR (NOT {same} AND {acc}.odd AND NOT {acc}.on)), "
            f"{acc} -> {acc}.hit OR ({acc}.odd AND NOT {acc}.on))")


def touches(edges: str, cx: str, cy: str, s: str, e: str = "t") -> str:
    """Some edge meets the hexagon centred at (cx, cy), widened by EPS."""
    ax, ay, bx, by = f"({e}.x1 - {cx})", f"({e}.y1 - {cy})", f"({e}.x2 - {cx})", f"({e}.y2 - {cy})"
    w = f"({s} * {SQRT3} / 2)"
    lim = f"({w} + {EPS})"
    sep = []
    for nx, ny in (("1D", "0D"), ("0.5D", f"{SQRT3} / 2"), ("-0.5D", f"{SQRT3} / 2")):
        pa, pb = f"({ax} * {nx} + {ay} * {ny})", f"({bx} * {nx} + {by} * {ny})"
        sep += [f"least({pa}, {pb}) > {lim}", f"greatest({pa}, {pb}) < -{lim}"]
    mx, my = f"(-({by} - {ay}))", f"({bx} - {ax})"
    reach = f"greatest(abs({mx} * {w} + {my} * {s} / 2), abs({mx} * {w} - {my} * {s} / 2), abs({my} * {s}))"
    sep.append(f"abs({ax} * {mx} + {ay} * {my}) > {reach} + sqrt({mx} * {mx} + {my} * {my}) * {EPS}")
    return f"exists({edges}, {e} -> NOT ({' OR '.join(sep)}))"


def pack(q: str, r: str, res: str) -> str:
    return f"(cast({res} AS BIGINT) * {1 << 56} + (cast({q} AS BIGINT) + {grid.OFFSET}) * {1 << 28} + (cast({r} AS BIGINT) + {grid.OFFSET}))"


def cell_of(x: str, y: str, res: str) -> str:
    s = edge_len(res)
    qf, rf = f"(({x} / {SQRT3} - {y} / 3D) / {s})", f"(({y} * (2D / 3D)) / {s})"
    tf = f"(-{qf} - {rf})"
    q, r, t = f"floor({qf} + 0.5D)", f"floor({rf} + 0.5D)", f"floor({tf} + 0.5D)"
    dq, dr, dt = f"abs({q} - {qf})", f"abs({r} - {rf})", f"abs({t} - {tf})"
    return (f"CASE WHEN {dq} > {dr} AND {dq} > {dt} THEN {pack(f'-{r} - {t}', r, res)} "
            f"WHEN {dr} > {dt} THEN {pack(q, f'-{q} - {t}', res)} ELSE {pack(q, r, res)} END")


def ring_ok(r: str) -> str:
    return (f"(size({r}) >= 4 AND get({r}, 0).x = get({r}, size({r}) - 1).x "
            f"AND get({r}, 0).y = get({r}, size({r}) - 1).y)")


def polygonal(g: str) -> str:
    return (f"coalesce({g}.type IN ('Polygon', 'MultiPolygon') AND size(flatten({g}.parts)) > 0 "
            f"AND forall({g}.parts, pp -> size(pp) > 0) AND forall(flatten({g}.parts), rr -> {ring_ok('rr')}), false)")


def _ring_text(r: str, v: str) -> str:
    return f"concat('(', array_join(transform({r}, {v} -> concat({num(f'{v}.x')}, ' ', {num(f'{v}.y')})), ', '), ')')"


def _geojson_body() -> str:
    t = "from_json(text, 'type string').type"
    c = "from_json(text, 'coordinates string').coordinates"
    coords = (f"CASE {t} WHEN 'Polygon' THEN filter(array(from_json({c}, 'array<array<array<double>>>')), p -> size(p) > 0) "
              f"WHEN 'MultiPolygon' THEN from_json({c}, 'array<array<array<array<double>>>>') "
              f"WHEN 'Point' THEN array(array(array(from_json({c}, 'array<double>')))) END")
    parts = f"transform({coords}, p -> transform(p, r -> transform(r, v -> named_struct('x', get(v, 0), 'y', get(v, 1)))))"
    return f"CASE WHEN text IS NOT NULL AND {t} IS NOT NULL THEN named_struct('type', {t}, 'parts', {parts}) END"


def _astext_body() -> str:
    pt = f"concat('POINT (', {num('g.parts[0][0][0].x')}, ' ', {num('g.parts[0][0][0].y')}, ')')"
    poly = f"concat('POLYGON (', array_join(transform(g.parts[0], r -> {_ring_text('r', 'v')}), ', '), ')')"
    multi = (f"concat('MULTIPOLYGON (', array_join(transform(g.parts, p -> concat('(', array_join(transform(p, "
             f"r -> {_ring_text('r', 'v')}), ', '), ')')), ', '), ')')")
    return (f"CASE WHEN g IS NOT NULL AND size(g.parts) > 0 THEN CASE WHEN g.type = 'Point' THEN {pt} "
            f"WHEN g.type = 'Polygon' AND {polygonal('g')} THEN {poly} "
            f"WHEN g.type = 'MultiPolygon' AND {polygonal('g')} THEN {multi} END END")


def _fromwkt_body() -> str:
    kw = f"upper(regexp_extract(wkt, {lit(r'^\s*([A-Za-z]+)')}, 1))"
    body = f"regexp_replace(wkt, {lit(r'(?i)^\s*[a-z]+(\s+(zm|z|m))?\s*')}, '')"
    js = f"translate(regexp_replace({body}, {lit(f'({_NUM})\\s+({_NUM})(\\s+{_NUM})*')}, {lit('[\"$1\",\"$2\"]')}), '()', '[]')"
    ring = "transform(r, v -> named_struct('x', try_cast(get(v, 0) AS DOUBLE), 'y', try_cast(get(v, 1) AS DOUBLE)))"
    return (f"CASE WHEN {kw} = 'POLYGON' THEN named_struct('type', 'Polygon', 'parts', "
            f"array(transform(from_json({js}, 'array<array<array<string>>>'), r -> {ring}))) "
            f"WHEN {kw} = 'MULTIPOLYGON' THEN named_struct('type', 'MultiPolygon', 'parts', "
            f"transform(from_json({js}, 'array<array<array<array<string>>>>'), p -> transform(p, r -> {ring}))) END")


def _edges_body() -> str:
    return ("flatten(transform(g.parts, (p, i) -> flatten(transform(p, r -> zip_with("
            "slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
            "(a, b) -> named_struct('g', cast(i AS BIGINT), 'x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y))))))")


def _along(r: str, term: str) -> str:
    """Sum of a term over the edges (a, b) of ring ``r``."""
    n = f"greatest(size({r}) - 1, 0)"
    return f"aggregate(zip_with(slice({r}, 1, {n}), slice({r}, 2, {n}), (a, b) -> {term}), 0D, (total, v) -> total + v)"


def _area_body() -> str:
    twice = _along("r", "(a.x - r[0].x) * (b.y - r[0].y) - (b.x - r[0].x) * (a.y - r[0].y)")
    part = f"aggregate(transform(p, (r, i) -> if(i = 0, 0.5D, -0.5D) * abs({twice})), 0D, (whole, ring) -> whole + ring)"
    return f"aggregate(transform(g.parts, p -> {part}), 0D, (sum, part) -> sum + part)"


def _length_body() -> str:
    return f"aggregate(transform(flatten(g.parts), r -> {_along('r', 'hypot(b.x - a.x, b.y - a.y)')}), 0D, (sum, ring) -> sum + ring)"


def _rows_body() -> str:
    s, h = edge_len("res"), f"(1.5D * {edge_len('res')})"
    r_lo = f"cast(floor((array_min(transform(edges, e -> least(e.y1, e.y2))) - {s}) / {h}) AS BIGINT) - 1"
    r_hi = f"cast(ceil((array_max(transform(edges, e -> greatest(e.y1, e.y2))) + {s}) / {h}) AS BIGINT) + 1"
    band = (f"filter(edges, e -> greatest(e.y1, e.y2) >= {h} * rr - {s} - {EPS} "
            f"AND least(e.y1, e.y2) <= {h} * rr + {s} + {EPS})")
    return (f"filter(transform(sequence({r_lo}, {r_hi}), rr -> named_struct('r', rr, 'band', {band})), "
            f"row -> size(row.band) > 0)")


def _row_chips_body() -> str:
    s, h = edge_len("res"), f"(1.5D * {edge_len('res')})"
    w = f"({s} * {SQRT3} / 2)"
    step = f"({s} * {SQRT3})"
    q_lo = f"cast(floor((array_min(transform(band, e -> least(e.x1, e.x2))) - {w}) / {step} - r / 2D) AS BIGINT) - 1"
    q_hi = f"cast(ceil((array_max(transform(band, e -> greatest(e.x1, e.x2))) + {w}) / {step} - r / 2D) AS BIGINT) + 1"
    cx, cy = f"({step} * (qq + r / 2D))", f"({h} * r)"
    cells = (f"transform(sequence({q_lo}, {q_hi}), qq -> named_struct('q', qq, 'cx', {cx}, 'cy', {cy}, "
             f"'touch', {touches('band', cx, cy, s)}))")
    keep = f"filter({cells}, c -> c.touch OR {contains('band', 'c.cx', 'c.cy')})"
    chip = (f"named_struct('cell', {pack('c.q', 'r', 'res')}, 'is_core', NOT c.touch, 'edges', "
            f"CASE WHEN c.touch THEN filter(band, e -> greatest(e.x1, e.x2) >= c.cx - {w} - {EPS}) "
            f"ELSE filter(band, e -> false) END)")
    return f"transform({keep}, c -> {chip})"


# name -> (parameters, return type, body)
FUNCTIONS: dict[str, tuple[str, str, str]] = {
    "st_point": ("x DOUBLE, y DOUBLE", "STRING",
                 f"CASE WHEN {finite('x')} AND {finite('y')} THEN concat('POINT (', {num('x')}, ' ', {num('y')}, ')') END"),
    "st_x": ("wkt STRING", "DOUBLE", point_coord("wkt", 1)),
    "st_y": ("wkt STRING", "DOUBLE", point_coord("wkt", 2)),
    "st_makeline": ("p1 STRING, p2 STRING", "STRING",
                    f"CASE WHEN {point_coord('p1', 1)} IS NOT NULL AND {point_coord('p1', 2)} IS NOT NULL "
                    f"AND {point_coord('p2', 1)} IS NOT NULL AND {point_coord('p2', 2)} IS NOT NULL "
                    f"THEN concat('LINESTRING (', {num(point_coord('p1', 1))}, ' ', {num(point_coord('p1', 2))}, ', ', "
                    f"{num(point_coord('p2', 1))}, ' ', {num(point_coord('p2', 2))}, ')') END"),
    "st_geomfromgeojson": ("text STRING", GEOMETRY, _geojson_body()),
    "st_ispolygonal": (f"g {GEOMETRY}", "BOOLEAN", polygonal("g")),
    "st_astext": (f"g {GEOMETRY}", "STRING", _astext_body()),
    "st_geomfromwkt": ("wkt STRING", GEOMETRY, _fromwkt_body()),
    "st_edges": (f"g {GEOMETRY}", f"array<{EDGE}>", _edges_body()),
    "st_area": (f"g {GEOMETRY}", "DOUBLE", _area_body()),
    "st_length": (f"g {GEOMETRY}", "DOUBLE", _length_body()),
    "st_contains_edges": (f"edges ARRAY<{EDGE}>, px DOUBLE, py DOUBLE", "BOOLEAN", contains("edges", "px", "py")),
    "grid_cell": ("x DOUBLE, y DOUBLE, res INT", "BIGINT",
                  f"CASE WHEN {finite('x')} AND {finite('y')} AND x >= -180 AND x <= 180 AND y >= -90 AND y <= 90 "
                  f"THEN {cell_of('x', 'y', 'res')} END"),
    "grid_rows": (f"edges ARRAY<{EDGE}>, res INT", f"array<struct<r: bigint, band: array<{EDGE}>>>", _rows_body()),
    "grid_row_chips": (f"r BIGINT, band ARRAY<{EDGE}>, res INT", f"array<{CHIP}>", _row_chips_body()),
}


class ZoneChips:
    """Rows of ``zone_chips``; none for a null geometry or one that is not polygonal."""

    def eval(self, shape, res):
        from geozone.operators.chips import zone_chips

        if shape is not None and shape["type"] in ("Polygon", "MultiPolygon"):
            yield from zone_chips([[[(v["x"], v["y"]) for v in ring] for ring in part] for part in shape["parts"]], res)


def register(spark: SparkSession) -> list[str]:
    """Create every function for this session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    spark.udtf.register("zone_chips", udtf(ZoneChips, returnType="cell: bigint, is_core: boolean, wkb: binary"))
    return [*FUNCTIONS, "zone_chips"]

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.operators import chips as CH
from geozone.operators import tessellate as T
from geozone.operators.spatial_join import ZoneIndex, refine, unindexed_join
from geozone.plans.zoning import explode_features
from geozone.sources import zones as Z
from tests import shapes


@pytest.fixture(scope="module")
def zones(spark):
    docs = spark.createDataFrame(shapes.documents(), "file_name string, body string")
    return Z.usable_zones(Z.zone_features_from_table(docs))


def _points(spark):
    rnd = random.Random(11)
    pts = [(i, round(rnd.uniform(-0.005, 0.125), 4), round(rnd.uniform(-0.005, 0.035), 4)) for i in range(3000)]
    # made-up edge cases: on an edge, on a vertex, on a hole edge, in a hole, in a notch,
    # level with a vertex, nulls and non-finite values, repeated rows
    special = [(-1, 0.005, 0.0), (-2, 0.0, 0.0), (-3, 0.043, 0.005), (-4, 0.045, 0.005), (-5, 0.027, 0.007),
               (-6, 0.062, 0.005), (-7, None, 0.005), (-8, float("nan"), 0.005), (-9, 0.005, 0.005),
               (-9, 0.005, 0.005), (-10, 0.008, 0.023), (-11, 0.05005, 0.02055)]
    return spark.createDataFrame(pts + special, "trip_id long, x double, y double")


def _indexed(index, pts):
    located = index.locate(pts, "x", "y", "m")
    return sorted((r[0], r[1]) for r in located.select("trip_id", F.explode("m.zone")).collect())


@pytest.mark.parametrize("res", [0, 4, 7, 8, 9, 10, 11])
def test_indexed_equals_unindexed(spark, zones, res):
    pts = _points(spark)
    truth = sorted((r["trip_id"], r["zone"]) for r in unindexed_join(pts, "x", "y", zones, ("zone",)).collect())
    idx = ZoneIndex.build(zones, res, ("feature_id", "zone"))
    assert _indexed(idx, pts) == truth


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffled partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_shuffled_joins_equal_broadcast_ones(spark, zones, many_tasks):
    pts = _points(spark)
    pts = pts.unionAll(spark.range(500).select("id", F.lit(0.005).alias("x"), F.lit(0.005).alias("y")))
    pts = pts.unionAll(spark.range(500).select("id", F.lit(None).cast("double").alias("x"), F.lit(0.005).alias("y")))
    small = ZoneIndex.build(zones, 9, ("feature_id", "zone"))
    large = ZoneIndex.build(zones, 9, ("feature_id", "zone"), broadcast_limit=0, hot_rows=40)
    assert small.broadcast and not large.broadcast
    want = _indexed(small, pts)
    assert _indexed(large, pts) == want
    assert large.locate(pts, "x", "y", "m").count() == pts.count()
    # The 501 points of one cell are dealt to several tasks, and so are those without a cell.
    spread = large._candidates(pts, "x", "y").where("x is null or x = 0.005").groupBy("x", F.spark_partition_id()).count()
    assert max(r["count"] for r in spread.collect()) < 400
    assert sorted(map(tuple, unindexed_join(pts, "x", "y", zones, ("zone",), broadcast_limit=0).select("trip_id", "zone").collect()), key=str) == sorted(want, key=str)


def test_candidates_hold_every_match(spark, zones):
    pts = _points(spark)
    pairs = ZoneIndex.build(zones, 9, ("feature_id", "zone")).candidate_pairs(pts, "x", "y")
    kept = refine(pairs, "x", "y")
    assert sorted((r.trip_id, r.zone) for r in kept.collect() if r.zone) == _indexed_named(spark, zones, pts)
    assert pairs.count() > kept.count()


def _indexed_named(spark, zones, pts):
    return [m for m in _indexed(ZoneIndex.build(zones, 9, ("feature_id", "zone")), pts) if m[1]]


def test_edge_cases(spark, zones):
    idx = ZoneIndex.build(zones, 9, ("feature_id", "zone"))
    got = {}
    for tid, z in _indexed(idx, _points(spark)):
        got.setdefault(tid, []).append(z)
    assert -1 not in got and -2 not in got and -3 not in got          # edge, vertex, hole edge
    assert -4 not in got and -5 not in got                              # hole, concave notch
    assert got[-6] == ["Diamond"]                                       # level with a vertex
    assert -7 not in got and -8 not in got                              # null and NaN
    assert got[-9] == ["Square", "Square"]                              # repeated rows stay separate
    assert sorted(got[-10]) == ["Other", "Twin", "Twin"]                # overlaps each give a row
    assert got[-11] == ["Speck"]                                        # polygon smaller than a cell


def test_points_on_cell_seams(spark, zones):
    from geozone.functions import grid
    s = grid.edge_length(9)
    w = s * 3 ** 0.5 / 2
    # corners and edge midpoints of cells inside the big square
    pts = []
    for q in range(-2, 3):
        for r in range(1, 4):
            cx, cy = s * 3 ** 0.5 * (q + r / 2), 1.5 * s * r
            for dx, dy in ((w, 0), (w, s / 2), (0, s), (-w, -s / 2), (w / 2, 0.75 * s)):
                x, y = cx + dx, cy + dy
                if 0 < x < 0.01 and 0 < y < 0.01:
                    pts.append((len(pts), x, y))
    df = spark.createDataFrame(pts, "trip_id long, x double, y double")
    idx = ZoneIndex.build(zones, 9, ("feature_id", "zone"))
    got = _indexed(idx, df)
    assert got == [(i, "Square") for i, _, _ in pts]


def test_points_on_sloping_edges(spark):
    """Points written with six decimals, on the edge between two triangles or one millionth beside it."""
    (ax, ay), (bx, by) = (-73.99, 40.7), (-73.92, 40.73)
    lower, upper = shapes.ring((ax, ay), (bx, ay), (bx, by)), shapes.ring((ax, ay), (bx, by), (ax, by))
    body = json.dumps({"type": "FeatureCollection", "features": [shapes.feature("lower", shapes.poly(lower)), shapes.feature("upper", shapes.poly(upper))]})
    docs = spark.createDataFrame([("triangles", body)], "file_name string, body string")
    triangles = Z.usable_zones(Z.zone_features_from_table(docs))
    pts, want = [], []
    for k in range(1, 1000):
        for step, zone in ((0, None), (1, "upper"), (-1, "lower")):
            x, y = -73_990_000 + 70 * k, 40_700_000 + 30 * k + step
            want += [(len(pts), zone)] if zone else []
            pts.append((len(pts), x / 10**6, y / 10**6))
    pts = spark.createDataFrame(pts, "trip_id long, x double, y double")
    assert _indexed(ZoneIndex.build(triangles, 9), pts) == want
    assert sorted(map(tuple, unindexed_join(pts, "x", "y", triangles).select("trip_id", "zone").collect())) == want


def test_zones_of_a_point_are_looked_for_once(spark, zones):
    located = ZoneIndex.build(zones, 9, ("feature_id", "zone")).locate(_points(spark), "x", "y", "pickup_matches")
    rows = explode_features(located, "pickup", "pickup_zone").select("trip_id", "pickup_zone")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("filter(__border") == 1


def test_edges_left_of_a_point_are_not_judged(spark, monkeypatch):
    side = G._cross
    monkeypatch.setattr(G, "_cross", lambda e, x, y: F.when(F.greatest(e["x1"], e["x2"]) < x, F.raise_error(F.lit("judged")).cast("double")).otherwise(side(e, x, y)))
    corners = shapes.square(0.0, 0.0, 1.0)
    edges = spark.createDataFrame([([(0, *map(float, (*a, *b))) for a, b in zip(corners, corners[1:])],)], f"edges {T.EDGES}")
    points = [(0.5, 0.5), (1.5, 0.5), (1.0, 0.5), (0.5, 1.0)]
    assert list(edges.select(*(G.strictly_inside("edges", F.lit(x), F.lit(y)) for x, y in points)).first()) == [True, False, False, False]


def test_unindexed_join_looks_only_at_edges_level_with_the_point(spark, monkeypatch):
    disc = shapes.ring(*((math.cos(k * math.pi / 1000), math.sin(k * math.pi / 1000)) for k in range(2000)))
    body = json.dumps({"type": "FeatureCollection", "features": [shapes.feature("disc", shapes.poly(disc))]})
    zones = Z.usable_zones(Z.zone_features_from_table(spark.createDataFrame([("disc", body)], "file_name string, body string")))
    pts = [(i, i / 50 - 1.01, 0.3) for i in range(101)]
    points = spark.createDataFrame(pts, "trip_id long, x double, y double")
    assert sorted(r.trip_id for r in unindexed_join(points, "x", "y", zones).collect()) == [i for i, x, y in pts if math.hypot(x, y) < 1]
    monkeypatch.setattr(G, "strictly_inside", lambda edges, x, y: F.size(edges) > 20)
    assert unindexed_join(points, "x", "y", zones).count() == 0


@pytest.mark.parametrize("res", [3, 8, 9, 11])
def test_tessellation_laws(spark, zones, res):
    chips = CH.tessellate(zones, res, ["feature_id", "zone"]).collect()
    areas = {r["zone"]: 0.0 for r in chips}
    seen = set()
    for r in chips:
        assert (r["feature_id"], r["cell"]) not in seen              # one chip per feature and cell
        seen.add((r["feature_id"], r["cell"]))
        areas[r["zone"]] += r["area"]
        assert r["area"] > 0 and r["wkb"] is not None
    truth = {r["zone"]: r["a"] for r in zones.groupBy("zone").agg(F.sum(G.polygon_area("geom")).alias("a")).collect()}
    for z, a in truth.items():
        assert areas[z] == pytest.approx(a, rel=1e-9), z
    # a hole smaller than a cell: its cell is border, never core
    holed = [r for r in chips if r["zone"] == "Holed"]
    assert any(not r["is_core"] for r in holed)

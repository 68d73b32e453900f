import json
import math

import pytest
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import wkb as W
from geozone.plans import zone_tables as ZT
from geozone.sources import zones as Z
from tests import shapes


@pytest.fixture(scope="module")
def feats(spark):
    docs = spark.createDataFrame(shapes.documents(), "file_name string, body string")
    return Z.zone_features_from_table(docs)


def test_documents_corrupt_null_and_empty(spark):
    docs = Z.documents_from_table(spark.createDataFrame(shapes.documents(), "file_name string, body string"))
    rep = {r["file_name"]: r for r in ZT.zone_documents_report(docs).collect()}
    assert rep["zones/cut.geojson"]["is_corrupt"] and rep["zones/cut.geojson"]["feature_count"] is None
    assert rep["zones/empty.geojson"]["feature_count"] == 0
    assert rep["zones/null.geojson"]["feature_count"] is None and not rep["zones/null.geojson"]["is_corrupt"]
    assert rep["zones/a.geojson"]["feature_count"] == len(shapes.FEATURES)


def test_features_and_usability(feats):
    rows = {(r["zone"], r["feature_index"]): r for r in feats.collect()}
    assert len(rows) == len(shapes.FEATURES)
    usable = {r["feature_index"] for r in feats.where("usable").collect()}
    names = [f["properties"].get("zone") for f in shapes.FEATURES]
    for i, n in enumerate(names):
        assert (i in usable) == (n not in ("NoGeom", "Empty", "Pin", "Open")), n


def test_polygon_and_multipolygon_parse_to_numbers(feats):
    r = feats.where(F.col("zone") == "Pair").select("geom").first()["geom"]
    assert r["type"] == "MultiPolygon" and len(r["parts"]) == 2
    assert isinstance(r["parts"][1][0][2]["x"], float)


def test_area_and_length(feats):
    got = {r["zone"]: (r["a"], r["l"]) for r in feats.where("usable").select(
        "zone", G.polygon_area("geom").alias("a"), G.geometry_length("geom").alias("l")).collect()}
    assert got["Square"][0] == pytest.approx(1e-4, rel=1e-9)
    assert got["Square"][1] == pytest.approx(0.04, rel=1e-9)
    assert got["Ell"][0] == pytest.approx(1e-4 - 0.006 * 0.006, rel=1e-9)
    assert got["Holed"][0] == pytest.approx(1e-4 - 1.6e-5, rel=1e-9)
    assert got["Holed"][1] == pytest.approx(0.04 + 0.016, rel=1e-9)
    assert got["Diamond"][0] == pytest.approx(0.5e-4, rel=1e-9)
    assert got["Pair"][0] == pytest.approx(2 * 1.6e-5, rel=1e-9)
    assert got["Reversed"][0] == pytest.approx(1e-4, rel=1e-9)


def test_wkt_round_trip_is_exact(feats):
    df = ZT.geometry_from_wkt(feats)
    rows = df.collect()
    assert rows and all(r["same"] for r in rows)
    kinds = {r["geom_type"] for r in rows}
    assert {"Polygon", "MultiPolygon", "Point"} <= kinds


def test_wkt_reader_accepts_spacing_and_exponents(spark):
    df = spark.createDataFrame([("POLYGON((1e0  2,3.5E+0 2,+3.5 .4e1 , 1 2))",), ("  point z ( -7.5e-1 40 12 ) ",),
                                ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((2 2, 3 2, 3 3, 2 2)))",)], "w string")
    rows = df.select(G.geometry_from_wkt("w").alias("g")).collect()
    p = rows[0]["g"]
    assert p["type"] == "Polygon"
    assert [(v["x"], v["y"]) for v in p["parts"][0][0]] == [(1.0, 2.0), (3.5, 2.0), (3.5, 4.0), (1.0, 2.0)]
    assert rows[1]["g"]["type"] == "Point" and rows[1]["g"]["parts"][0][0][0]["x"] == -0.75
    assert len(rows[2]["g"]["parts"]) == 2


def test_wkt_null_for_open_or_empty(feats):
    w = {r["feature_index"]: r["wkt"] for r in ZT.geometry_to_wkt(feats).collect()}
    names = [f["properties"].get("zone") for f in shapes.FEATURES]
    for n in ("NoGeom", "Empty", "Open"):
        assert w[names.index(n)] is None
    assert w[names.index("Pin")] == "POINT (0.5 0.5)"


def test_geojson_text_parses_back_to_same_value(feats):
    for r in ZT.geometry_to_json(feats).collect():
        src = shapes.FEATURES[r["feature_index"]]["geometry"]
        assert (json.loads(r["json_geometry"]) if r["json_geometry"] is not None else None) == src


def test_wkb_round_trip(feats):
    rows = ZT.geometry_wkb(feats).collect()
    assert rows and all(r["round_trip"] for r in rows)
    sq = [r for r in rows if r["feature_index"] == 0][0]
    assert sq["decoded_vertices"] == 5 and bytes(sq["wkb"])[:5] == b"\x01\x03\x00\x00\x00"


def test_point_and_line_text_null_for_bad_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (float("nan"), 1.0), (float("inf"), 1.0), (-74.0, 0.0)],
                               "x double, y double")
    got = [r[0] for r in df.select(G.point_wkt("x", "y")).collect()]
    assert got == ["POINT (1 2)", None, None, None, "POINT (-74 0)"]
    back = df.where(G.finite("x")).select(G.point_wkt_x(G.point_wkt("x", "y")).alias("x")).collect()
    assert [r["x"] for r in back] == [1.0, -74.0]


def test_wkb_codec_matches_manual_encoding():
    b = W.encode("Polygon", [0, 1, 1, 0], [0, 0, 1, 0], [4], [1])
    t, xs, ys, rs, pr = W.decode(b)
    assert (t, xs, ys, rs, pr) == ("Polygon", [0.0, 1.0, 1.0, 0.0], [0.0, 0.0, 1.0, 0.0], [4], [1])
    assert len(b) == 1 + 4 + 4 + 4 + 4 * 16
    assert not math.isnan(xs[0])


def test_features_of_one_document_are_parsed_by_many_tasks(spark):
    squares = [shapes.feature(str(i), shapes.poly(shapes.square(i / 100, 0.0, 0.01))) for i in range(200)]
    body = json.dumps({"type": "FeatureCollection", "features": squares})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as for a large document
    try:
        found = Z.features(Z.documents_from_table(spark.createDataFrame([("one", body)], "file_name string, body string")))
        tasks = found.groupBy(F.spark_partition_id()).agg(F.count("geom").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 4 and sum(r.n for r in tasks) == 200

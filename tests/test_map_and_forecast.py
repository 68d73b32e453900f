"""The map layer and the demand forecast, on made-up zones and counts."""

import datetime as dt
import json

import pytest

from geozone.plans.forecast import forecast_demand
from geozone.plans.map_layer import map_features, write_map_layer


def test_map_features_keep_what_was_given(spark, tmp_path):
    given = [{"type": "Feature", "properties": {"zone": " É ", "n": 1.5, "on": True, "none": None, "list": [1, {"a": "b"}], "pickups": "old"},
              "geometry": {"type": "Polygon", "coordinates": [[[-73.123456, 1, 7], [2.5, 3.0], [4, 5], [-73.123456, 1, 7]]]}},
             {"type": "Feature", "properties": None, "geometry": {"type": "Polygon", "coordinates": []}}]
    files = spark.createDataFrame([("a", json.dumps({"features": given})), ("cut", '{"features": [')], "file_name string, body string")
    counts = spark.createDataFrame([("a", 0, 3, 0), ("a", 1, 0, 8)], "file_name string, feature_index int, pickups long, dropoffs long")
    features = map_features(files, counts)
    got = {r.feature_index: json.loads(r.feature) for r in features.collect()}
    assert got[0] == {**given[0], "properties": {**given[0]["properties"], "pickups": 3, "dropoffs": 0}}
    assert got[1] == {**given[1], "properties": {"pickups": 0, "dropoffs": 8}}
    write_map_layer(features, str(tmp_path / "layer"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "layer")).collect()]
    assert sorted(map(str, lines)) == sorted(map(str, got.values()))


def test_forecast_learns_from_the_past_alone(spark):
    start = dt.date(2015, 3, 2)
    rows = [("steady", start - dt.timedelta(d), 14 if (start - dt.timedelta(d)).weekday() < 5 else 0) for d in range(1, 85)]
    later = [("steady", start, 500), ("new", start + dt.timedelta(1), 9), ("steady", start - dt.timedelta(400), 999)]
    zones = spark.createDataFrame([("steady",), ("steady",), ("new",), ("quiet",)], "zone string")
    forecast = lambda rows: {(r.zone, (r.day - start).days): (r.predicted, r.actual)
                             for r in forecast_demand(spark.createDataFrame(rows, "zone string, day date, pickups long"), zones, start, 7).collect()}
    got = forecast(rows + later)
    assert len(got) == 21
    assert [got["steady", d][0] for d in range(7)] == pytest.approx([14] * 5 + [0, 0])
    assert got["steady", 0][1] == 500 and got["new", 1] == (0, 9) and got["quiet", 3] == (0, 0)
    assert {k: v[0] for k, v in forecast(rows).items()} == {k: v[0] for k, v in got.items()}

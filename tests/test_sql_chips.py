"""Chips from SQL text: the same as from DataFrames, with the pickups in each."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from geozone import jobs
from geozone.operators import chips as CH
from geozone.operators.spatial_join import ZoneIndex
from geozone.operators.tuning import optimal_resolution
from geozone.plans.sql_chips import chip_demand
from geozone.sources import zones as Z
from tests import shapes


@pytest.mark.parametrize("res", [7, 10])
def test_chip_demand(spark, tmp_path, res):
    docs = spark.createDataFrame([(*d, datetime.datetime(2015, 1, 1)) for d in shapes.documents()], "file_name string, body string, modified_at timestamp")
    points = [(0.005, 0.005)] * 3 + [(0.008, 0.023), (0.045, 0.005), (None, 0.1), (0.0, 0.0), (0.205, 0.205), (0.0811, 0.0013)]
    trips = spark.createDataFrame(points, "pickup_longitude double, pickup_latitude double")
    docs.write.parquet(str(tmp_path / "zones"))
    trips.write.parquet(str(tmp_path / "trips"))
    name, location = jobs.scratch_database(spark, "t" + uuid.uuid4().hex[:6])
    got = chip_demand(spark, str(tmp_path / "trips"), str(tmp_path / "zones"), name, location, res).collect()

    zones = Z.usable_zones(Z.zone_features_from_table(docs))
    keys = ["file_name", "feature_index", "zone", "cell", "is_core", "wkb"]
    want = CH.tessellate(zones, res, ["feature_id", *keys[:3]]).select(keys).collect()
    assert {tuple(r)[:6] for r in got} == set(map(tuple, want)) and len(got) == len(want)
    held = ZoneIndex.build(zones, res, ("feature_id", "feature_index")).locate(trips, "pickup_longitude", "pickup_latitude", "m")
    counts = {r.f: r.n for r in held.select(F.explode("m.feature_index").alias("f")).groupBy("f").agg(F.count("*").alias("n")).collect()}
    found = {}
    for r in got:
        found[r.feature_index] = found.get(r.feature_index, 0) + r.pickups
    assert {f: n for f, n in found.items() if n} == counts


def test_no_polygon_to_choose_a_resolution_from(spark):
    docs = spark.createDataFrame(shapes.documents()[1:], "file_name string, body string")
    with pytest.raises(ValueError, match="no polygon"):
        optimal_resolution(Z.usable_zones(Z.zone_features_from_table(docs)))

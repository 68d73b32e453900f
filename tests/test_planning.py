"""Borders, nearest zones and planning reports on small zones and trips made up for the tests."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from geozone import jobs
from geozone.plans.sql_density import zone_density

from .shapes import feature, poly, ring, square

TRIP = ("trip_id long, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_longitude double, "
        "pickup_latitude double, dropoff_longitude double, dropoff_latitude double")
WEST, EAST, AWAY = (0.005, 0.005), (0.015, 0.005), (0.5, 0.5)
TOWN = [feature("West", poly(square(0.0, 0.0, 0.01))), feature("East", poly(square(0.01, 0.002, 0.01))),
        feature("Corner", poly(square(-0.01, -0.01, 0.01))), feature("West", poly(square(0.0, 0.0, 0.01)))]


def files(spark, *documents):
    rows = [(f"{i}.geojson", json.dumps({"type": "FeatureCollection", "features": found}), datetime(2015, 1 + 5 * i, 1))
            for i, found in enumerate(documents)]
    return spark.createDataFrame(rows, "file_name string, body string, modified_at timestamp_ntz")


def trip(number, start, end, origin, goal=AWAY, cab="X"):
    return (number, cab, start, end, *origin, *goal)


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_density_from_sql(spark, tmp_path):
    holed = feature("Holed", poly(square(0.04, 0.0, 0.01), square(0.043, 0.003, 0.004)))
    files(spark, [TOWN[0], holed]).write.parquet(f"{tmp_path}/zones")
    now = datetime(2015, 1, 1)
    spark.createDataFrame([trip(1, now, now, WEST), trip(2, now, now, WEST), trip(3, now, now, (0.045, 0.005))], TRIP).write.parquet(f"{tmp_path}/trips")
    database, folder = jobs.scratch_database(spark, "density_test")
    west, ring_zone = rows(zone_density(spark, f"{tmp_path}/trips", f"{tmp_path}/zones", database, folder))
    assert west == ("0.geojson", 0, "West", pytest.approx(1e-4), pytest.approx(0.04), 2, pytest.approx(2e4))
    assert ring_zone == ("0.geojson", 1, "Holed", pytest.approx(8.4e-5), pytest.approx(0.056), 0, 0.0)


def test_months_add_up_to_the_borough_matrix(spark, sf001):
    months = jobs.od_matrix_by_borough_month(spark, sf001).groupBy("pickup_borough", "dropoff_borough").agg(F.sum("trips"))
    assert rows(months) == rows(jobs.borough_od_matrix(spark, sf001))

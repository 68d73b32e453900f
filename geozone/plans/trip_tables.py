"""Trip-side geometry jobs: points, lines, grid cells and the silver trip layers.

All of it is per-row arithmetic and string building in the JVM; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import grid

# code columns the refresh job drops from silver trips
DEFAULT_DROP = ("vendorId", "rateCodeId", "store_and_fwd_flag", "payment_type")


def make_points(trips: DataFrame) -> DataFrame:
    """Pickup and dropoff points as coordinate pairs, null unless finite."""
    p = G.make_point("pickup_longitude", "pickup_latitude")
    d = G.make_point("dropoff_longitude", "dropoff_latitude")
    return trips.select("trip_id", G.point_x(p).alias("pickup_x"), G.point_y(p).alias("pickup_y"),
                        G.point_x(d).alias("dropoff_x"), G.point_y(d).alias("dropoff_y"),
                        p.isNotNull().alias("pickup_valid"), d.isNotNull().alias("dropoff_valid"))


def make_lines(trips: DataFrame) -> DataFrame:
    """Straight pickup-to-dropoff line as WKT and its planar length in degrees."""
    ok = (G.finite("pickup_longitude") & G.finite("pickup_latitude")
          & G.finite("dropoff_longitude") & G.finite("dropoff_latitude"))
    length = F.hypot(F.col("dropoff_longitude") - F.col("pickup_longitude"),
                     F.col("dropoff_latitude") - F.col("pickup_latitude"))
    return trips.select("trip_id",
                        G.line_wkt("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude").alias("trip_line"),
                        F.when(ok, length).alias("line_length"))


def point_cells(trips: DataFrame, res: int = 9) -> DataFrame:
    """Grid cell of both trip ends at ``res`` (validated before planning)."""
    grid.check_resolution(res)
    return trips.select("trip_id",
                        grid.point_cell("pickup_longitude", "pickup_latitude", res).alias("pickup_cell"),
                        grid.point_cell("dropoff_longitude", "dropoff_latitude", res).alias("dropoff_cell"))


def with_point_wkt(trips: DataFrame) -> DataFrame:
    return (trips.withColumn("pickup_geom", G.point_wkt("pickup_longitude", "pickup_latitude"))
            .withColumn("dropoff_geom", G.point_wkt("dropoff_longitude", "dropoff_latitude")))


def silver_trips(trips: DataFrame) -> DataFrame:
    """Silver trips of the SQL pipeline: id, distance, times, both WKT points, total."""
    return with_point_wkt(trips).select("trip_id", "trip_distance", "pickup_datetime", "dropoff_datetime",
                                        "pickup_geom", "dropoff_geom", "total_amount")


def silver_trips_wide(trips: DataFrame, drop: tuple[str, ...] = DEFAULT_DROP) -> DataFrame:
    """Silver trips of the refresh job: drop the code columns (names the table
    lacks are ignored), keep the rest, add both WKT points."""
    return with_point_wkt(trips.drop(*drop))


def index_trips(silver: DataFrame, res: int = 9) -> DataFrame:
    """Add both ends' grid cells and the trip line to WKT-point trips.

    Trips that still have their coordinate columns use those.  For others the
    coordinates are read back from the WKT, with one regular expression per number.
    """
    grid.check_resolution(res)
    if {"pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"} <= set(silver.columns):
        ends = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]
        (px, py), (dx, dy) = ([F.when(G.finite(x) & G.finite(y), F.col(c)) for c in (x, y)] for x, y in ends)
    else:
        px, py = G.point_wkt_x("pickup_geom"), G.point_wkt_y("pickup_geom")
        dx, dy = G.point_wkt_x("dropoff_geom"), G.point_wkt_y("dropoff_geom")
    t = (silver.withColumn("__px", px).withColumn("__py", py).withColumn("__dx", dx).withColumn("__dy", dy))
    return (t.withColumn("pickup_cell", grid.point_cell("__px", "__py", res))
            .withColumn("dropoff_cell", grid.point_cell("__dx", "__dy", res))
            .withColumn("trip_line", G.line_wkt("__px", "__py", "__dx", "__dy")))

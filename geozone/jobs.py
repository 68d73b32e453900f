"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables ``taxi_trips``, ``taxi_trips_legacy`` and ``zone_files`` (one
``<name>.parquet`` each), and returns a DataFrame.  Jobs that store tables put
them in a fresh database under the session's ``spark.checkpoint.dir`` (the
shared folder of the cluster), so a run never meets tables of another run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozone.functions import grid
from geozone.operators import chips as CH
from geozone.operators import tuning
from geozone.operators.borders import nearest_zone, shared_borders
from geozone.operators.spatial_join import ZoneIndex, refine, unindexed_join
from geozone.plans import incremental as INC
from geozone.plans import planning as P
from geozone.plans import reports as R
from geozone.plans import trip_quality as Q
from geozone.plans import trip_tables as TT
from geozone.plans import zone_tables as ZT
from geozone.plans import zoning as ZN
from geozone.plans.forecast import forecast_demand
from geozone.plans.map_layer import map_features, write_map_layer
from geozone.plans.pipelines import refresh_after_each_delivery
from geozone.plans.sql_chips import chip_demand
from geozone.plans.sql_density import zone_density
from geozone.sources import catalog as C
from geozone.sources.layers import Layers

DEFAULT_RES = 9


# --------------------------------------------------------------------------
# inputs
# --------------------------------------------------------------------------

def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/taxi_trips.parquet")


def legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/taxi_trips_legacy.parquet")


def zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/zone_files.parquet")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ZN.zone_features(zone_files(spark, data_dir))


def zone_index(spark: SparkSession, data_dir: str, res: int = DEFAULT_RES) -> ZoneIndex:
    grid.check_resolution(res)
    return ZoneIndex.build(ZN.usable_zones(zone_files(spark, data_dir)), res, ZN.PAYLOAD)


def labelled_trips(spark: SparkSession, data_dir: str, res: int = DEFAULT_RES, end: str | None = None) -> DataFrame:
    """Trips with ``pickup_matches`` and ``dropoff_matches``, or only those of one end."""
    ends = [e for e in ZN.CURRENT_ENDS if end in (None, e[0])]
    return ZN.label_ends(trips(spark, data_dir), zone_index(spark, data_dir, res), ends)


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null labels of usable features."""
    return ZN.usable_zones(zone_files(spark, data_dir)).where(F.col("zone").isNotNull()).select("zone").distinct()


def scratch_database(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """A new database name and folder under ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    tag = uuid.uuid4().hex[:12]
    name = f"{prefix}_{tag}"
    return name, f"{root.rstrip('/')}/geozone/{name}.db"


# --------------------------------------------------------------------------
# zone geometry
# --------------------------------------------------------------------------

def geometry_from_geojson(spark, data_dir):
    return ZT.geometry_profile(features(spark, data_dir))


def geometry_to_json(spark, data_dir):
    return ZT.geometry_to_json(features(spark, data_dir))


def geometry_to_wkt(spark, data_dir):
    return ZT.geometry_to_wkt(features(spark, data_dir))


def geometry_from_wkt(spark, data_dir):
    return ZT.geometry_from_wkt(features(spark, data_dir))


def geometry_wkb(spark, data_dir):
    return ZT.geometry_wkb(features(spark, data_dir))


def polygon_area(spark, data_dir):
    return ZT.polygon_area(features(spark, data_dir))


def geometry_length(spark, data_dir):
    return ZT.geometry_length(features(spark, data_dir))


def zone_measures(spark, data_dir):
    return ZT.zone_measures(features(spark, data_dir))


def zone_bounding_boxes(spark, data_dir):
    return ZT.zone_bounding_boxes(features(spark, data_dir))


def zone_lookup(spark, data_dir):
    return ZT.zone_lookup(features(spark, data_dir))


def zone_feature_validation(spark, data_dir):
    return ZT.zone_feature_validation(features(spark, data_dir))


# --------------------------------------------------------------------------
# trip geometry and grid
# --------------------------------------------------------------------------

def make_points(spark, data_dir):
    return TT.make_points(trips(spark, data_dir))


def make_lines(spark, data_dir):
    return TT.make_lines(trips(spark, data_dir))


def point_cell(spark, data_dir, res: int = DEFAULT_RES):
    return TT.point_cells(trips(spark, data_dir), res)


def pickup_cell_density(spark, data_dir, res: int = DEFAULT_RES):
    """Pickups per grid cell, with the cell centre for mapping."""
    grid.check_resolution(res)
    t = trips(spark, data_dir).select(grid.point_cell("pickup_longitude", "pickup_latitude", res).alias("cell"))
    counts = t.where(F.col("cell").isNotNull()).groupBy("cell").agg(F.count(F.lit(1)).alias("pickups"))
    cx, cy = grid.cell_centre(grid.cell_q("cell"), grid.cell_r("cell"), res)
    return counts.select("cell", F.lit(res).alias("resolution"), cx.alias("centre_x"), cy.alias("centre_y"), "pickups")


def tessellate_zones(spark, data_dir, res: int = DEFAULT_RES):
    z = ZN.usable_zones(zone_files(spark, data_dir))
    chips = CH.tessellate(z, res, ["feature_id", "file_name", "feature_index", "zone"])
    return chips.select("file_name", F.col("feature_index").cast("int"), "zone", "cell", "is_core", "wkb")


def zones_indexed(spark, data_dir, role: str = "pickup", res: int = DEFAULT_RES):
    if role not in ("pickup", "dropoff"):
        raise ValueError("role must be 'pickup' or 'dropoff'")
    z = ZN.usable_zones(zone_files(spark, data_dir))
    chips = CH.tessellate(z, res, ["feature_id", "zone"])
    return chips.select(F.col("zone").alias(f"{role}_zone"), "cell", "is_core", "wkb")


def tessellation_profile(spark, data_dir, resolutions=(7, 8, 9, 10)):
    z = ZN.usable_zones(zone_files(spark, data_dir))
    return tuning.tessellation_profile(z, resolutions)


def resolution_metrics(spark, data_dir, sample_rows: int = 150):
    return tuning.resolution_metrics(ZN.usable_zones(zone_files(spark, data_dir)), sample_rows)


def optimal_resolution(spark, data_dir, sample_fraction: float = 0.75):
    return tuning.optimal_resolution(ZN.usable_zones(zone_files(spark, data_dir)), sample_fraction)


# --------------------------------------------------------------------------
# spatial joins
# --------------------------------------------------------------------------

def pickup_zone_join(spark, data_dir, res: int = DEFAULT_RES):
    grid.check_resolution(res)
    idx = zone_index(spark, data_dir, res)
    located = idx.locate(trips(spark, data_dir), "pickup_longitude", "pickup_latitude", "pickup_matches")
    return ZN.explode_features(located, "pickup", "pickup_zone").select("trip_id", "pickup_zone")


def dropoff_zone_join(spark, data_dir, res: int = DEFAULT_RES):
    grid.check_resolution(res)
    idx = zone_index(spark, data_dir, res)
    located = idx.locate(trips(spark, data_dir), "dropoff_longitude", "dropoff_latitude", "dropoff_matches")
    return ZN.explode_features(located, "dropoff", "dropoff_zone").select("trip_id", "dropoff_zone")


def origin_destination_join(spark, data_dir, res: int = DEFAULT_RES):
    lab = labelled_trips(spark, data_dir, res)
    rows = ZN.explode_features(lab, "pickup", "pickup_zone")
    rows = ZN.explode_features(rows, "dropoff", "dropoff_zone")
    return rows.select("trip_id", "pickup_zone", "dropoff_zone")


def unindexed_pickup_join(spark, data_dir):
    z = ZN.usable_zones(zone_files(spark, data_dir))
    return (unindexed_join(trips(spark, data_dir), "pickup_longitude", "pickup_latitude", z, ("zone",))
            .select("trip_id", F.col("zone").alias("pickup_zone")))


def candidate_pairs(spark, data_dir, res: int = DEFAULT_RES):
    idx = zone_index(spark, data_dir, res)
    pairs = idx.candidate_pairs(trips(spark, data_dir), "pickup_longitude", "pickup_latitude")
    return pairs.select("trip_id", "pickup_longitude", "pickup_latitude", "cell",
                        F.col("zone").alias("pickup_zone"), "is_core", F.size("edges").alias("chip_edges"))


def refine_candidates(spark, data_dir, res: int = DEFAULT_RES):
    idx = zone_index(spark, data_dir, res)
    pairs = idx.candidate_pairs(trips(spark, data_dir), "pickup_longitude", "pickup_latitude")
    return (refine(pairs, "pickup_longitude", "pickup_latitude")
            .select("trip_id", "cell", F.col("zone").alias("pickup_zone"), "is_core"))


def pickup_in_zone_flag(spark, data_dir, zone: str | None = None, res: int = DEFAULT_RES):
    """Flag trips whose pickup is strictly inside the zone(s) labelled ``zone``
    (by default the first label in code-point order)."""
    usable = ZN.usable_zones(zone_files(spark, data_dir))
    if zone is None:
        zone = usable.where(F.col("zone").isNotNull()).agg(F.min("zone")).first()[0]
    chosen = usable.where(F.col("zone") == F.lit(zone))
    idx = ZoneIndex.build(chosen, res, ("feature_id", "zone"))
    t = trips(spark, data_dir)
    located = idx.locate(t, "pickup_longitude", "pickup_latitude", "m")
    from geozone.functions.geometry import finite
    ok = finite("pickup_longitude") & finite("pickup_latitude")
    return located.select("trip_id", F.when(ok, F.size("m") > 0).alias("inside"))


def unmatched_trips(spark, data_dir, res: int = DEFAULT_RES):
    from geozone.functions.geometry import finite
    idx = zone_index(spark, data_dir, res)
    t = trips(spark, data_dir)
    t = idx.locate(t, "pickup_longitude", "pickup_latitude", "pickup_matches", on_edge="pickup_on_edge")
    t = idx.locate(t, "dropoff_longitude", "dropoff_latitude", "dropoff_matches", on_edge="dropoff_on_edge")
    ends = []
    for end, x, y in ZN.CURRENT_ENDS:
        X, Y = F.col(x), F.col(y)
        reason = (F.when(~(finite(X) & finite(Y)), "missing")
                  .when((X == 0.0) & (Y == 0.0), "zero")
                  .when((X < -180) | (X > 180) | (Y < -90) | (Y > 90), "out_of_range")
                  .when(F.col(f"{end}_on_edge"), "boundary")
                  .otherwise("outside"))
        ends.append(F.when(F.size(f"{end}_matches") == 0, F.struct(F.lit(end).alias("trip_end"), reason.alias("reason"))))
    return (t.select("trip_id", F.explode(F.filter(F.array(*ends), lambda e: e.isNotNull())).alias("e"))
            .select("trip_id", "e.trip_end", "e.reason"))


def multi_zone_matches(spark, data_dir, res: int = DEFAULT_RES):
    idx = zone_index(spark, data_dir, res)
    t = idx.locate(trips(spark, data_dir), "pickup_longitude", "pickup_latitude", "m")
    names = F.array_sort(F.filter(F.transform("m", lambda c: c["zone"]), lambda v: v.isNotNull()))
    return t.where(F.size("m") >= 2).select("trip_id", F.size("m").cast("int").alias("match_count"), names.alias("zones"))


def legacy_pickup_zone_join(spark, data_dir, res: int = DEFAULT_RES):
    idx = zone_index(spark, data_dir, res)
    located = idx.locate(legacy_trips(spark, data_dir), "Start_Lon", "Start_Lat", "pickup_matches")
    return ZN.explode_features(located, "pickup", "pickup_zone").select("trip_id", "pickup_zone")


# --------------------------------------------------------------------------
# reports
# --------------------------------------------------------------------------

def od_matrix(spark, data_dir):
    return R.od_matrix(labelled_trips(spark, data_dir))


def borough_od_matrix(spark, data_dir):
    return R.borough_od_matrix(labelled_trips(spark, data_dir))


def od_matrix_by_borough_month(spark, data_dir):
    return R.od_matrix_by_borough_month(labelled_trips(spark, data_dir))


def od_duration_median(spark, data_dir):
    return R.od_duration_median(labelled_trips(spark, data_dir))


def top_dropoff_zones_per_pickup_zone(spark, data_dir):
    return R.top_dropoff_zones_per_pickup_zone(labelled_trips(spark, data_dir))


def top_od_pairs(spark, data_dir):
    return R.top_od_pairs(labelled_trips(spark, data_dir))


def intra_zone_share(spark, data_dir):
    return R.intra_zone_share(labelled_trips(spark, data_dir))


def monthly_od_trips(spark, data_dir):
    return R.monthly_od_trips(labelled_trips(spark, data_dir))


def od_matrix_all_feeds(spark, data_dir):
    both = Q.unify_trip_layouts(trips(spark, data_dir), legacy_trips(spark, data_dir))
    return R.od_matrix_all_feeds(ZN.label_ends(both, zone_index(spark, data_dir)))


def pickups_per_zone(spark, data_dir):
    return R.pickups_per_zone(labelled_trips(spark, data_dir, end="pickup"), zone_labels(spark, data_dir))


def dropoffs_per_zone(spark, data_dir):
    return R.dropoffs_per_zone(labelled_trips(spark, data_dir, end="dropoff"), zone_labels(spark, data_dir))


def hourly_pickups_per_zone(spark, data_dir):
    return R.hourly_pickups_per_zone(labelled_trips(spark, data_dir, end="pickup"))


def daily_pickups_per_zone(spark, data_dir):
    return R.daily_pickups_per_zone(labelled_trips(spark, data_dir, end="pickup"))


def daily_top_pickup_zones(spark, data_dir):
    return R.daily_top_pickup_zones(labelled_trips(spark, data_dir, end="pickup"))


def weekday_hour_profile(spark, data_dir):
    return R.weekday_hour_profile(labelled_trips(spark, data_dir, end="pickup"))


def zone_fare_stats(spark, data_dir):
    return R.zone_fare_stats(labelled_trips(spark, data_dir, end="pickup"))


def zone_speed_by_hour(spark, data_dir):
    return R.zone_speed_by_hour(labelled_trips(spark, data_dir, end="pickup"))


def approx_distinct_medallions_per_zone(spark, data_dir):
    return R.approx_distinct_medallions_per_zone(labelled_trips(spark, data_dir, end="pickup"))


def approx_distance_quantiles_per_zone(spark, data_dir):
    return R.approx_distance_quantiles_per_zone(labelled_trips(spark, data_dir, end="pickup"))


def zone_match_rate_by_file(spark, data_dir):
    return R.zone_match_rate_by_file(labelled_trips(spark, data_dir))


# --------------------------------------------------------------------------
# planning
# --------------------------------------------------------------------------

def daily_disruption_report(spark, data_dir):
    boroughs = ZN.usable_zones(zone_files(spark, data_dir)).where("borough is not null").select("borough").distinct()
    return P.daily_disruption_report(labelled_trips(spark, data_dir, end="pickup"), boroughs)


def empty_cab_flows(spark, data_dir):
    return P.empty_cab_flows(trips(spark, data_dir), zone_index(spark, data_dir))


def zone_adjacency(spark, data_dir):
    return shared_borders(ZN.usable_zones(zone_files(spark, data_dir)))


def smoothed_zone_demand(spark, data_dir):
    return P.smoothed_zone_demand(labelled_trips(spark, data_dir, end="pickup"), zone_labels(spark, data_dir), zone_adjacency(spark, data_dir))


def trips_by_zone_revision(spark, data_dir):
    files = zone_files(spark, data_dir)
    return P.trips_by_zone_revision(trips(spark, data_dir), P.zone_versions(ZN.usable_zones(files), files))


def nearest_zone_join(spark, data_dir, max_distance: float = 0.01):
    """Pickups in no zone, with the nearest zone within ``max_distance`` degrees."""
    named = ZN.usable_zones(zone_files(spark, data_dir)).where("zone is not null")
    x, y = "pickup_longitude", "pickup_latitude"
    located = ZoneIndex.build(named, DEFAULT_RES).locate(trips(spark, data_dir).select("trip_id", x, y), x, y, "matches")
    outside = located.where(F.size("matches") == 0).drop("matches")
    return nearest_zone(outside, x, y, named, max_distance).select("trip_id", "zone", "distance")


def zone_density_sql(spark, data_dir):
    db, loc = scratch_database(spark, "zone_density")
    return zone_density(spark, f"{data_dir}/taxi_trips.parquet", f"{data_dir}/zone_files.parquet", db, loc)


def zone_map_export(spark, data_dir, res: int = DEFAULT_RES):
    """Write the zones with their trip counts as a map layer and return its features."""
    zones = ZN.usable_zones(zone_files(spark, data_dir))
    located = ZN.label_ends(trips(spark, data_dir), ZoneIndex.build(zones, res, ("feature_id",)))
    counts = zones.select("file_name", F.col("feature_index").cast("int"), "feature_id")
    for end in ("pickup", "dropoff"):
        found = located.select(F.explode(f"{end}_matches.feature_id").alias("feature_id")).groupBy("feature_id").agg(F.count("*").alias("n"))
        counts = counts.join(found, "feature_id", "left").withColumn(f"{end}s", F.coalesce("n", F.lit(0))).drop("n")
    features = map_features(zone_files(spark, data_dir), counts.drop("feature_id")).persist()
    write_map_layer(features, scratch_database(spark, "zone_map")[1])
    return features


def zone_demand_forecast(spark, data_dir, first_day: dt.date = dt.date(2015, 12, 1), days: int = 31):
    labelled = ZN.explode_labels(labelled_trips(spark, data_dir, end="pickup"), "pickup", alias="zone")
    demand = labelled.groupBy("zone", F.to_date("pickup_datetime").alias("day")).agg(F.count("*").alias("pickups"))
    return forecast_demand(demand, zone_labels(spark, data_dir), first_day, days)


def chip_demand_sql(spark, data_dir, res: int = DEFAULT_RES):
    db, loc = scratch_database(spark, "chip_demand")
    return chip_demand(spark, f"{data_dir}/taxi_trips.parquet", f"{data_dir}/zone_files.parquet", db, loc, res)


# --------------------------------------------------------------------------
# data quality
# --------------------------------------------------------------------------

def trip_validation(spark, data_dir):
    return Q.trip_validation(trips(spark, data_dir))


def quarantine_bad_trips(spark, data_dir):
    db, loc = scratch_database(spark, "trip_quality")
    C.create_database(spark, db, loc)
    return Q.write_quarantine(trips(spark, data_dir), f"{db}.trips_clean", f"{db}.trips_quarantine")


def dedupe_trip_records(spark, data_dir):
    return Q.dedupe_trip_records(trips(spark, data_dir))


def late_trip_records(spark, data_dir):
    return Q.late_trip_records(trips(spark, data_dir))


def trip_quality_report_by_file(spark, data_dir):
    return Q.trip_quality_report_by_file(trips(spark, data_dir))


def unify_trip_layouts(spark, data_dir):
    return Q.unify_trip_layouts(trips(spark, data_dir), legacy_trips(spark, data_dir))


# --------------------------------------------------------------------------
# layers
# --------------------------------------------------------------------------

def refreshed(spark: SparkSession, layer: str, rows: DataFrame) -> DataFrame:
    """Store one layer that each run replaces."""
    layers = Layers(spark, *scratch_database(spark, "taxi_layers"))
    with layers.refresh() as store:
        store(layer, rows)
    return layers.read(layer)


def failsafe_gold_refresh(spark, data_dir, res: int = DEFAULT_RES):
    layers = Layers(spark, *scratch_database(spark, "taxi_refresh"))
    return refresh_after_each_delivery(layers, trips(spark, data_dir), zone_files(spark, data_dir), res)


def trips_bronze(spark, data_dir):
    db, loc = scratch_database(spark, "taxi_bronze")
    C.create_database(spark, db, loc)
    C.register_files(spark, f"{db}.taxi_trips_bronze", f"{data_dir}/taxi_trips.parquet")
    return C.register_files(spark, f"{db}.taxi_trips_bronze", f"{data_dir}/taxi_trips.parquet")


def zones_silver(spark, data_dir):
    db, loc = scratch_database(spark, "taxi_silver")
    C.create_database(spark, db, loc)
    return C.create_table_once(ZT.silver_zones(features(spark, data_dir)), f"{db}.neighbourhoods_silver")


def zones_silver_with_json(spark, data_dir):
    return refreshed(spark, "neighborhood_silver_dlt", ZT.silver_zones(features(spark, data_dir), with_json=True))


def trips_silver(spark, data_dir):
    db, loc = scratch_database(spark, "taxi_silver")
    C.create_database(spark, db, loc)
    return C.create_table_once(TT.silver_trips(trips(spark, data_dir)), f"{db}.trips_silver")


def trips_silver_wide(spark, data_dir):
    return refreshed(spark, "taxi_trips_silver_dlt", TT.silver_trips_wide(trips(spark, data_dir)))


def trips_indexed(spark, data_dir, res: int = DEFAULT_RES):
    t = TT.index_trips(TT.silver_trips(trips(spark, data_dir)), res)
    return t.select("trip_id", "trip_distance", "pickup_geom", "dropoff_geom", "pickup_cell", "dropoff_cell", "trip_line")


# --------------------------------------------------------------------------
# incremental tables
# --------------------------------------------------------------------------

def incremental_gold_by_file(spark, data_dir, files_per_run: int = 4):
    """Run the by-file job until no file is left, then once more (a no-op)."""
    db, loc = scratch_database(spark, "taxi_incremental")
    C.create_database(spark, db, loc)
    job = INC.IncrementalGold(spark, f"{db}.od_gold_by_file", f"{db}.od_gold_files", zone_index(spark, data_dir))
    t = trips(spark, data_dir)
    while job.run(t, files_per_run) > 0:
        pass
    job.run(t, files_per_run)
    return spark.table(job.table).select("trip_id", "source_file", "pickup_zone", "dropoff_zone")


def gold_upsert_corrections(spark, data_dir):
    """Merge trip records into the keyed pickup gold table one arrival month at
    a time (in ingestion order), then merge everything once more (a no-op)."""
    db, loc = scratch_database(spark, "taxi_upsert")
    C.create_database(spark, db, loc)
    job = INC.UpsertGold(spark, f"{db}.pickup_gold_keyed", loc, zone_index(spark, data_dir))
    t = trips(spark, data_dir)
    months = [r[0] for r in t.select(F.trunc(F.to_date("ingested_at"), "month").alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        job.merge(t.where(F.trunc(F.to_date("ingested_at"), "month") == F.lit(m)))
    job.merge(t)
    return job.read()

"""Demand and flow reports over zone-labelled trips.

Every report starts from :func:`geozone.plans.zoning.label_ends`: each trip row
keeps its own columns plus an array of the zone features holding each end.
Trips are never grouped by row; labels are de-duplicated inside each row with
``array_distinct`` (a trip counts once per label even if several features
share it) and only then exploded, so the only shuffles are the final
aggregations, which Spark pre-aggregates map-side.  Hot zones (an airport
stand holding a large share of pickups) therefore cost one partial aggregate
per task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geozone.functions.clock import hour_start, seconds_between
from geozone.plans.zoning import end_labels, explode_labels


def _od(labelled: DataFrame, field: str = "zone") -> DataFrame:
    p = explode_labels(labelled, "pickup", field, "pickup_label")
    return p.withColumn("dropoff_label", F.explode(end_labels("dropoff", field)))


def od_matrix(labelled: DataFrame) -> DataFrame:
    return (_od(labelled).groupBy("pickup_label", "dropoff_label").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("pickup_label").alias("pickup_zone"), F.col("dropoff_label").alias("dropoff_zone"), "trips"))


def borough_od_matrix(labelled: DataFrame) -> DataFrame:
    return (_od(labelled, "borough").groupBy("pickup_label", "dropoff_label").agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("pickup_label").alias("pickup_borough"), F.col("dropoff_label").alias("dropoff_borough"), "trips"))


def od_matrix_by_borough_month(labelled: DataFrame) -> DataFrame:
    """Trips between boroughs per calendar month of pickup."""
    return (_od(labelled, "borough").groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month"),
                                             F.col("pickup_label").alias("pickup_borough"), F.col("dropoff_label").alias("dropoff_borough"))
            .agg(F.count(F.lit(1)).alias("trips")))


def duration_minutes() -> F.Column:
    return seconds_between("pickup_datetime", "dropoff_datetime").cast("double") / 60


def od_duration_median(labelled: DataFrame) -> DataFrame:
    """Exact median duration per zone pair.  ``percentile`` keeps one count
    per distinct duration, merged across tasks, so memory follows distinct
    durations (seconds), not trips."""
    od = _od(labelled).withColumn("duration", duration_minutes())
    return (od.groupBy("pickup_label", "dropoff_label")
            .agg(F.count(F.lit(1)).alias("trips"), F.percentile("duration", 0.5).alias("median_minutes"))
            .select(F.col("pickup_label").alias("pickup_zone"), F.col("dropoff_label").alias("dropoff_zone"),
                    "trips", "median_minutes"))


def top_dropoff_zones_per_pickup_zone(labelled: DataFrame, k: int = 5) -> DataFrame:
    pairs = od_matrix(labelled)
    w = Window.partitionBy("pickup_zone").orderBy(F.col("trips").desc(), F.col("dropoff_zone").asc())
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("pickup_zone", F.col("rank").cast("int"), "dropoff_zone", "trips"))


def top_od_pairs(labelled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pairs.  The pair table is bounded by zones squared;
    a global top-k over it is a ``limit`` after a sort, which Spark runs as a
    per-task top-k merged on one node."""
    pairs = od_matrix(labelled)
    top = pairs.orderBy(F.col("trips").desc(), "pickup_zone", "dropoff_zone").limit(k)
    w = Window.orderBy(F.col("trips").desc(), "pickup_zone", "dropoff_zone")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pickup_zone", "dropoff_zone", "trips")


def intra_zone_share(labelled: DataFrame) -> DataFrame:
    d = labelled.withColumn("__d", end_labels("dropoff")).where(F.size("__d") > 0)
    p = explode_labels(d, "pickup", "zone", "zone")
    return (p.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"),
                                  F.sum(F.array_contains("__d", F.col("zone")).cast("bigint")).alias("same_zone_trips"))
            .withColumn("share", F.col("same_zone_trips") / F.col("trips")))


def monthly_od_trips(labelled: DataFrame) -> DataFrame:
    od = _od(labelled).withColumn("month", F.trunc(F.to_date("pickup_datetime"), "month"))
    return (od.groupBy("month", "pickup_label", "dropoff_label")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
            .select("month", F.col("pickup_label").alias("pickup_zone"), F.col("dropoff_label").alias("dropoff_zone"),
                    "trips", "avg_total_amount"))


def od_matrix_all_feeds(labelled_unified: DataFrame) -> DataFrame:
    """Pair counts per feed plus an ``all`` row per pair, one grouping-sets
    aggregation (``(pair, feed)`` and ``(pair)``)."""
    od = _od(labelled_unified)
    counts = (od.groupBy("pickup_label", "dropoff_label", "feed").agg(F.count(F.lit(1)).alias("trips")))
    both = counts.groupBy("pickup_label", "dropoff_label").agg(F.sum("trips").alias("trips")) \
        .withColumn("feed", F.lit("all"))
    return (counts.unionByName(both)
            .select(F.col("pickup_label").alias("pickup_zone"), F.col("dropoff_label").alias("dropoff_zone"),
                    "feed", F.col("trips").cast("bigint")))


def _per_label(labelled: DataFrame, end: str, labels_of_zones: DataFrame, out: str) -> DataFrame:
    counts = explode_labels(labelled, end, "zone", "zone").groupBy("zone").agg(F.count(F.lit(1)).alias(out))
    return (labels_of_zones.join(counts, "zone", "left")
            .select("zone", F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)))


def pickups_per_zone(labelled: DataFrame, zone_labels: DataFrame) -> DataFrame:
    """Pickups per label, labels without pickups included (``zone_labels``:
    one row per distinct non-null label of a usable feature)."""
    return _per_label(labelled, "pickup", zone_labels, "pickups")


def dropoffs_per_zone(labelled: DataFrame, zone_labels: DataFrame) -> DataFrame:
    return _per_label(labelled, "dropoff", zone_labels, "dropoffs")


def hourly_pickups_per_zone(labelled: DataFrame) -> DataFrame:
    p = explode_labels(labelled, "pickup", "zone", "zone")
    return (p.groupBy("zone", hour_start("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def daily_pickups_per_zone(labelled: DataFrame) -> DataFrame:
    p = explode_labels(labelled, "pickup", "zone", "zone")
    return (p.groupBy("zone", F.to_date("pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("pickups"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers")))


def daily_top_pickup_zones(labelled: DataFrame, k: int = 3) -> DataFrame:
    per_day = daily_pickups_per_zone(labelled)
    w = Window.partitionBy("day").orderBy(F.col("pickups").desc(), F.col("zone").asc())
    return (per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "zone", "pickups"))


def weekday_hour_profile(labelled: DataFrame) -> DataFrame:
    p = explode_labels(labelled, "pickup", "borough", "borough")
    # dayofweek is 1 = Sunday; shift to 1 = Monday .. 7 = Sunday
    wd = ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("int")
    return (p.groupBy("borough", wd.alias("weekday"), F.hour("pickup_datetime").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def zone_fare_stats(labelled: DataFrame) -> DataFrame:
    p = explode_labels(labelled, "pickup", "zone", "zone")
    return p.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"),
                                 F.avg("trip_distance").alias("avg_trip_distance"),
                                 F.sum("tip_amount").alias("total_tip"))


def zone_speed_by_hour(labelled: DataFrame) -> DataFrame:
    hours = seconds_between("pickup_datetime", "dropoff_datetime").cast("double") / 3600
    ok = labelled.where(F.col("trip_distance").isNotNull() & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    p = explode_labels(ok, "pickup", "zone", "zone").withColumn("speed", F.col("trip_distance") / hours)
    return (p.groupBy("zone", F.hour("pickup_datetime").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("speed").alias("avg_mph")))


def approx_distinct_medallions_per_zone(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct cabs per pickup label.  With a relative standard
    deviation of 1%, a 5% error is five standard deviations away."""
    p = explode_labels(labelled, "pickup", "zone", "zone")
    return p.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"),
                                 F.approx_count_distinct("medallion", rsd).cast("double").alias("medallions"))


def approx_distance_quantiles_per_zone(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile distance per pickup label from Spark's
    mergeable quantile sketch; rank error is at most ``1/accuracy`` of n."""
    p = explode_labels(labelled.where(F.col("trip_distance").isNotNull()), "pickup", "zone", "zone")
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    return (p.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("zone", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def zone_match_rate_by_file(labelled: DataFrame) -> DataFrame:
    pm = F.size("pickup_matches") > 0
    dm = F.size("dropoff_matches") > 0
    return (labelled.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(pm.cast("bigint")).alias("pickups_matched"),
                 F.sum(dm.cast("bigint")).alias("dropoffs_matched"),
                 F.sum((pm & dm).cast("bigint")).alias("both_matched"))
            .withColumn("pickup_match_rate", F.col("pickups_matched") / F.col("rows")))

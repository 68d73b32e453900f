"""Shared steps of every zone-labelling job: load zones, index them, label trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozone.operators.spatial_join import ZoneIndex, labels
from geozone.sources import zones as Z

PAYLOAD = ("feature_id", "zone", "borough")

# trip ends of the current feed: (name, longitude column, latitude column)
CURRENT_ENDS = (("pickup", "pickup_longitude", "pickup_latitude"),
                ("dropoff", "dropoff_longitude", "dropoff_latitude"))
LEGACY_ENDS = (("pickup", "Start_Lon", "Start_Lat"), ("dropoff", "End_Lon", "End_Lat"))


def zone_features(zone_files: DataFrame) -> DataFrame:
    """Every feature of every parseable document of a ``(file_name, body)`` table."""
    return Z.zone_features_from_table(zone_files)


def usable_zones(zone_files: DataFrame) -> DataFrame:
    """Polygonal features with closed rings, each with a ``feature_id``."""
    return Z.usable_zones(zone_features(zone_files))


def build_index(zone_files: DataFrame, res: int = 9, payload: tuple[str, ...] = PAYLOAD) -> ZoneIndex:
    return ZoneIndex.build(usable_zones(zone_files), res, payload)


def label_ends(trips: DataFrame, index: ZoneIndex, ends=CURRENT_ENDS) -> DataFrame:
    """Add ``<end>_matches`` (array of containing zone features) for each trip end."""
    out = trips
    for name, x, y in ends:
        out = index.locate(out, x, y, f"{name}_matches")
    return out


def end_labels(end: str, field: str = "zone") -> Column:
    """Distinct non-null labels of the zones holding one trip end."""
    return labels(F.col(f"{end}_matches"), field)


def explode_labels(df: DataFrame, end: str, field: str = "zone", alias: str | None = None) -> DataFrame:
    """One row per (trip row, distinct non-null label of the zones holding ``end``)."""
    return df.withColumn(alias or f"{end}_{field}", F.explode(end_labels(end, field)))


def explode_features(df: DataFrame, end: str, alias: str) -> DataFrame:
    """One row per (trip row, zone feature holding ``end``), label possibly null."""
    # Spark guards a plain explode by a filter on the array's size, for which it would look
    # for the zones of every point a second time.  An outer explode has no such guard.
    return (df.withColumn("__m", F.explode_outer(F.col(f"{end}_matches"))).where(F.col("__m").isNotNull())
            .withColumn(alias, F.col("__m.zone")).drop("__m"))

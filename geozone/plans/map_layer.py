"""The zones as a map layer: GeoJSON features that carry their trip counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("pickups", "dropoffs")
_TEXT = "features array<struct<properties: string, geometry: string>>"


def map_features(zone_files: DataFrame, counts: DataFrame) -> DataFrame:
    """file_name, feature_index, pickups, dropoffs and ``feature``, the text of one GeoJSON
    Feature, for each feature in ``counts`` (file_name, feature_index, pickups, dropoffs).

    Properties and geometry are taken from the file's own text, so their values stay as
    they are, whatever their types.  The counts replace given properties of their names."""
    given = (zone_files.select("file_name", F.posexplode(F.from_json("body", _TEXT)["features"]).alias("feature_index", "f"))
             .select("file_name", "feature_index", F.from_json("f.properties", "map<string,variant>").alias("given"), F.parse_json("f.geometry").alias("geometry")))
    kept = F.map_filter(F.coalesce("given", F.create_map().cast("map<string,variant>")), lambda name, _: ~name.isin(*COUNTS))
    own = F.create_map(*(c for name in COUNTS for c in (F.lit(name), F.parse_json(F.col(name).cast("string")))))
    feature = F.struct(F.lit("Feature").alias("type"), F.map_concat(kept, own).alias("properties"), "geometry")
    return counts.join(given, ["file_name", "feature_index"]).select(
        "file_name", "feature_index", *COUNTS, F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_map_layer(features: DataFrame, path: str) -> None:
    """Write the features as text files, one complete Feature a line."""
    features.select("feature").write.text(path)

"""Zone polygons delivered as GeoJSON FeatureCollection documents.

Zones arrive either as a folder of multi-line ``.geojson`` files or as a table
of ``(file_name, body)`` rows holding the same documents.  Both are read with
one declared schema that keeps each feature's geometry as raw JSON text:
schema inference would turn the coordinates of a folder mixing Polygon and
MultiPolygon features into strings.  A document that is not valid JSON is kept
as a row flagged ``is_corrupt`` instead of failing the read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozone.functions import geometry as G

FEATURE = "struct<type: string, properties: map<string,string>, geometry: string>"
DOCUMENT_SCHEMA = f"type string, features array<{FEATURE}>, _corrupt_record string"
FOLDER_SCHEMA = f"type string, features array<{FEATURE}>, _corrupt_record string"


def documents_from_table(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Parse a table of GeoJSON documents, one document per row.

    Returns ``file_name, type, features, is_corrupt``.
    """
    doc = F.from_json(F.col(body_col), DOCUMENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record",
                                                         "mode": "PERMISSIVE"})
    return (files.select(F.col(name_col).alias("file_name"), doc.alias("doc"))
            .select("file_name",
                    F.col("doc.type").alias("type"),
                    F.col("doc.features").alias("features"),
                    (F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull()).alias("is_corrupt")))


def read_geojson_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of whole-file GeoJSON documents, one row per file.

    ``file_name`` is the file's path relative to ``path``.  Returns
    ``file_name, type, features, is_corrupt``.
    """
    root = path.rstrip("/")
    df = (spark.read.schema(FOLDER_SCHEMA)
          .option("multiLine", True)
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("recursiveFileLookup", True)
          .json(root))
    return documents_from_folder_rows(df, root)


def documents_from_folder_rows(df: DataFrame, root: str) -> DataFrame:
    """Shape rows read from a GeoJSON folder or table like :func:`documents_from_table`."""
    full = F.col("_metadata.file_path")
    rel = F.regexp_replace(full, r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    return df.select(rel.alias("file_name"), "type", "features",
                     F.col("_corrupt_record").isNotNull().alias("is_corrupt"))


def _escape(s: str) -> str:
    import re
    return re.escape(s.lstrip("/").replace("//", "/"))


def features(docs: DataFrame) -> DataFrame:
    """One row per element of each document's ``features`` array.

    Corrupt documents and null or empty arrays give no rows.  Columns:
    ``file_name, feature_index, collection_type, feature_type, properties,
    zone, borough, location_id, json_geometry, raw, geom, usable``.
    ``geom`` is the parsed geometry (first two numbers per position) and
    ``usable`` says it is a Polygon or MultiPolygon with closed rings of four
    or more positions.  The features of one document are dealt to all tasks before
    their geometries are parsed.
    """
    f = (docs.where(~F.col("is_corrupt"))
         .select("file_name", F.col("type").alias("collection_type"),
                 F.posexplode("features").alias("feature_index", "f"))
         .repartition("file_name", "feature_index"))
    raw = G.geojson_raw(F.col("f.geometry"))
    props = F.coalesce(F.col("f.properties"), F.create_map().cast("map<string,string>"))
    return (f.select("file_name", "feature_index", "collection_type",
                     F.col("f.type").alias("feature_type"),
                     props.alias("properties"),
                     F.col("f.geometry").alias("json_geometry"),
                     raw.alias("raw"))
            .withColumn("zone", F.col("properties")["zone"])
            .withColumn("borough", F.col("properties")["borough"])
            .withColumn("location_id", F.col("properties")["location_id"])
            .withColumn("geom", G.raw_to_geometry("raw"))
            .withColumn("usable", G.is_polygonal("geom")))


def zone_features_from_table(files: DataFrame) -> DataFrame:
    """Features of a ``(file_name, body)`` zone table.

    The result is persisted: it is a small dimension table read by several
    steps, and caching it also keeps the optimiser from re-parsing each
    geometry once per filter it pushes below the parse.
    """
    return features(documents_from_table(files)).persist(StorageLevel.MEMORY_AND_DISK)


def usable_zones(feats: DataFrame) -> DataFrame:
    """Polygonal features only, with a stable per-feature id used to keep the
    polygons of different features apart in later containment tests."""
    return (feats.where("usable")
            .withColumn("feature_id", F.xxhash64("file_name", "feature_index")))

"""Zone-side jobs: parse, profile, serialise, measure and validate zone features.

Input is a ``(file_name, body)`` table of GeoJSON documents (or the rows of
:func:`geozone.sources.zones.read_geojson_folder`).  These jobs are small: the
zone table of a city has hundreds of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.functions import wkb as W
from geozone.sources import zones as Z


def geometry_profile(feats: DataFrame) -> DataFrame:
    """Type, parts, rings, vertices and usability of every feature geometry."""
    g = F.col("geom")
    return feats.select("file_name", F.col("feature_index").cast("int"),
                        F.col("raw.type").alias("geom_type"),
                        G.n_parts(g).cast("int").alias("n_parts"),
                        G.n_rings(g).cast("int").alias("n_rings"),
                        G.n_vertices(g).cast("int").alias("n_vertices"),
                        F.col("usable"))


def geometry_to_json(feats: DataFrame) -> DataFrame:
    """The geometry object of every feature as JSON text (numbers stay numbers)."""
    return feats.select("file_name", F.col("feature_index").cast("int"), F.col("json_geometry"))


def geometry_to_wkt(feats: DataFrame) -> DataFrame:
    wkt = G.geometry_to_wkt(F.col("geom"))
    return (feats.select("file_name", F.col("feature_index").cast("int"), wkt.alias("wkt"))
            .select("file_name", "feature_index", G.wkt_type("wkt").alias("wkt_type"), "wkt"))


def geometry_from_wkt(feats: DataFrame) -> DataFrame:
    """Write each geometry as WKT, read it back and check nothing was lost."""
    w = feats.select("file_name", F.col("feature_index").cast("int"), "geom",
                     G.geometry_to_wkt(F.col("geom")).alias("wkt")).where(F.col("wkt").isNotNull())
    back = w.withColumn("back", G.geometry_from_wkt(F.col("wkt")))
    b = F.col("back")
    return back.select("file_name", "feature_index", b["type"].alias("geom_type"),
                       G.n_parts(b).cast("int").alias("n_parts"), G.n_rings(b).cast("int").alias("n_rings"),
                       G.n_vertices(b).cast("int").alias("n_vertices"),
                       F.coalesce(b["parts"] == F.col("geom.parts"), F.lit(False)).alias("same"))


def geometry_wkb(feats: DataFrame) -> DataFrame:
    """WKB of every usable geometry, decoded again to prove the round trip."""
    u = feats.where("usable").select("file_name", F.col("feature_index").cast("int"), "geom",
                                     W.flatten(F.col("geom")).alias("flat"))
    enc = u.withColumn("wkb", W.to_wkb(F.col("geom")))
    dec = enc.withColumn("dec", W.from_wkb(F.col("wkb")))
    same = ((F.col("dec.type") == F.col("flat.type")) & (F.col("dec.xs") == F.col("flat.xs"))
            & (F.col("dec.ys") == F.col("flat.ys")) & (F.col("dec.ring_sizes") == F.col("flat.ring_sizes"))
            & (F.col("dec.part_rings") == F.col("flat.part_rings")))
    return dec.select("file_name", "feature_index", "wkb", F.size("dec.xs").cast("int").alias("decoded_vertices"),
                      F.coalesce(same, F.lit(False)).alias("round_trip"))


def polygon_area(feats: DataFrame) -> DataFrame:
    return feats.where("usable").select("file_name", F.col("feature_index").cast("int"), "zone",
                                        G.polygon_area(F.col("geom")).alias("area"))


def geometry_length(feats: DataFrame) -> DataFrame:
    return feats.where("usable").select("file_name", F.col("feature_index").cast("int"), "zone",
                                        G.geometry_length(F.col("geom")).alias("length"))


def zone_bounding_boxes(feats: DataFrame) -> DataFrame:
    bb = G.bounding_box(F.col("geom"))
    return (feats.where("usable").select("file_name", F.col("feature_index").cast("int"), "zone", bb.alias("bb"))
            .select("file_name", "feature_index", "zone", "bb.min_x", "bb.max_x", "bb.min_y", "bb.max_y"))


def zone_measures(feats: DataFrame) -> DataFrame:
    """Exploration view: every feature's WKT with its area and length."""
    wkt = G.geometry_to_wkt(F.col("geom"))
    shown = F.when(wkt.isNotNull(), F.col("geom"))
    return feats.select("zone", wkt.alias("geometry"),
                        F.when(wkt.isNotNull(), G.polygon_area(shown)).alias("area"),
                        F.when(wkt.isNotNull(), G.geometry_length(shown)).alias("length"))


def zone_lookup(feats: DataFrame) -> DataFrame:
    return feats.select("file_name", F.col("feature_index").cast("int"), "location_id", "zone", "borough", "usable")


def zone_feature_validation(feats: DataFrame) -> DataFrame:
    """Everything that makes a feature unusable or ambiguous, in a fixed order.

    ``repeated_feature`` compares properties and geometry with earlier
    features (file_name, then index order); ``shared_zone`` looks for another
    feature with the same label and a different geometry.  Both are window
    functions over the small zone table.
    """
    raw, g = F.col("raw"), F.col("geom")
    null_geom = F.col("json_geometry").isNull() | raw.isNull() | raw["type"].isNull()
    empty = ~null_geom & (F.coalesce(F.size(F.flatten(F.flatten(raw["coords"]))), F.lit(0)) == 0)
    not_poly = ~null_geom & ~raw["type"].isin(*G.POLYGONAL)
    bad_ring = (~null_geom & ~empty & raw["type"].isin(*G.POLYGONAL)
                & ~F.coalesce(F.forall(F.flatten(g["parts"]), G.ring_ok), F.lit(False)))
    extra = ~null_geom & G.has_extra_dimensions(raw)
    has_zone = F.map_contains_key(F.col("properties"), F.lit("zone"))
    missing = ~has_zone
    padded = has_zone & F.coalesce(F.col("zone") != F.trim(F.col("zone")), F.lit(False))
    gkey = F.coalesce(F.to_json(F.col("geom.parts")), F.lit("null"))
    props = F.to_json(F.map_entries(F.col("properties")))
    order = Window.partitionBy("__props", "__g").orderBy("file_name", "feature_index")
    f = (feats.withColumn("__g", gkey).withColumn("__props", props)
         .withColumn("__rank", F.row_number().over(order)))
    by_zone = Window.partitionBy("zone")
    f = f.withColumn("__geoms", F.size(F.collect_set("__g").over(by_zone)))
    repeated = F.col("__rank") > 1
    shared = F.col("zone").isNotNull() & (F.col("__geoms") > 1)
    names = ["null_geometry", "empty_geometry", "not_polygonal", "bad_ring", "extra_dimensions",
             "missing_zone", "padded_zone", "repeated_feature", "shared_zone"]
    flags = [null_geom, empty, not_poly, bad_ring, extra, missing, padded, repeated, shared]
    probs = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in zip(names, flags)]),
                     lambda v: v.isNotNull())
    first4 = F.lit(False)
    for c in flags[:4]:
        first4 = first4 | F.coalesce(c, F.lit(False))
    return f.select("file_name", F.col("feature_index").cast("int"), "zone", probs.alias("problems"),
                    (~first4).alias("usable"))


def zone_documents_report(docs: DataFrame) -> DataFrame:
    """One row per zone document: type, feature count and whether it is corrupt."""
    return docs.select("file_name", F.when(~F.col("is_corrupt"), F.col("type")).alias("type"),
                       F.when(~F.col("is_corrupt"), F.size("features")).cast("int").alias("feature_count"),
                       "is_corrupt")


def silver_zones(feats: DataFrame, with_json: bool = False) -> DataFrame:
    """Silver zone layer: collection type, properties, [JSON text,] WKT."""
    cols = [F.col("collection_type").alias("type"), "properties"]
    if with_json:
        cols.append("json_geometry")
    cols.append(G.geometry_to_wkt(F.col("geom")).alias("geometry"))
    return feats.select(*cols)


def features_of(zone_files: DataFrame) -> DataFrame:
    return Z.zone_features_from_table(zone_files)

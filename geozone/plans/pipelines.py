"""Raw-to-gold jobs: trips labelled with the zones of their pickup and dropoff.

Two layouts of the same medallion architecture:

* :func:`run_gold_pipeline` - write-once layers.  Bronze tables are
  registered over the raw files (zones re-registered on every run, trips only
  if absent); silver and gold tables are stored only if absent, so a rerun
  leaves them unchanged and a rerun after a stop creates only what is
  missing.
* :func:`run_refresh_pipeline` - every layer replaced whole on each run, in
  dependency order, from one entry point.  A run that fails leaves all as it was.

Both label trips with the grid-indexed join of
:class:`geozone.operators.spatial_join.ZoneIndex`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozone.functions import geometry as G
from geozone.operators.spatial_join import ZoneIndex
from geozone.plans import trip_tables as TT
from geozone.plans import zone_tables as ZT
from geozone.plans.zoning import explode_features
from geozone.sources import catalog as C
from geozone.sources import zones as Z
from geozone.sources.layers import Layers

GOLD_COLUMNS = ("trip_id", "trip_distance", "pickup_geom", "dropoff_geom", "pickup_cell", "dropoff_cell",
                "pickup_zone", "dropoff_zone", "trip_line")
PICKUP_GOLD_COLUMNS = ("trip_id", "trip_distance", "pickup_geom", "pickup_zone", "dropoff_geom",
                       "pickup_cell", "dropoff_cell")


@dataclass(frozen=True)
class TableNames:
    """Table names of one pipeline, all inside ``database``."""

    database: str
    zones_bronze: str = "neighborhood_zones_bronze"
    trips_bronze: str = "taxi_trips_bronze"
    zones_silver: str = "neighbourhoods_silver"
    trips_silver: str = "trips_silver"
    gold: str = "gold_taxi_trips"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"


def zones_from_silver(silver_zones: DataFrame) -> DataFrame:
    """Usable zones (one row per feature) from a silver zone table of WKT."""
    g = G.geometry_from_wkt(F.col("geometry"))
    return (silver_zones.select(F.col("properties")["zone"].alias("zone"),
                                F.col("properties")["borough"].alias("borough"), g.alias("geom"))
            .where(G.is_polygonal("geom"))
            .withColumn("feature_id", F.monotonically_increasing_id()))


def od_gold(indexed_trips: DataFrame, index: ZoneIndex) -> DataFrame:
    """Trips (with ``__px`` .. ``__dy`` coordinates) labelled with every
    pickup and every dropoff zone feature; trips with an end in no zone drop out."""
    located = index.locate(indexed_trips, "__px", "__py", "pickup_matches")
    located = index.locate(located, "__dx", "__dy", "dropoff_matches")
    rows = explode_features(located, "pickup", "pickup_zone")
    rows = explode_features(rows, "dropoff", "dropoff_zone")
    return rows.select(*GOLD_COLUMNS)


def run_gold_pipeline(spark: SparkSession, trips_path: str, zones_path: str, database: str,
                      res: int = 9, location: str | None = None, trips_format: str = "parquet",
                      names: TableNames | None = None) -> DataFrame:
    """Write-once raw-to-gold job.  Returns the gold table."""
    L = names or TableNames(database)
    C.create_database(spark, database, location)
    bronze_z = C.register_zone_folder(spark, L.name(L.zones_bronze), zones_path)
    bronze_t = C.register_files(spark, L.name(L.trips_bronze), trips_path, trips_format)

    docs = Z.documents_from_folder_rows(bronze_z.select("*", "_metadata"), zones_path)
    silver_z = C.create_table_once(ZT.silver_zones(Z.features(docs)), L.name(L.zones_silver))
    silver_t = C.create_table_once(TT.silver_trips(bronze_t), L.name(L.trips_silver))

    gold_name = L.name(L.gold)
    if not spark.catalog.tableExists(gold_name):
        index = ZoneIndex.build(zones_from_silver(silver_z), res, ("feature_id", "zone"))
        C.create_table_once(od_gold(TT.index_trips(silver_t, res), index), gold_name)
    return spark.table(gold_name)


class IncompleteDocument(ValueError):
    """A zone file is not one complete JSON document."""


def refresh_pickup_gold(layers: Layers, trips: DataFrame, documents: DataFrame, res: int = 9,
                        drop: tuple[str, ...] = TT.DEFAULT_DROP, incomplete: str | None = None) -> DataFrame:
    """Replace every layer from raw trips to gold trips labelled with each zone that
    holds the pickup, in dependency order; returns the gold layer.

    bronze trips -> silver trips (codes dropped, WKT points);
    zone documents -> silver zones (properties, JSON text, WKT);
    both silver -> gold.  If anything fails, all layers stay as they were.  Documents
    that can't be parsed are passed over; with ``incomplete``, a boolean column of
    ``documents``, those it marks make the refresh fail."""
    with layers.refresh() as store:
        if incomplete and (bad := documents.where(incomplete).select("file_name").first()):
            raise IncompleteDocument(bad.file_name)
        bronze = store("taxi_trips_bronze_dlt", trips)
        silver_t = store("taxi_trips_silver_dlt", TT.silver_trips_wide(bronze, drop))
        silver_z = store("neighborhood_silver_dlt", ZT.silver_zones(Z.features(documents), with_json=True))
        index = ZoneIndex.build(zones_from_silver(silver_z), res, ("feature_id", "zone"))
        located = index.locate(TT.index_trips(silver_t, res), "__px", "__py", "pickup_matches")
        store("taxi_pickup_gold", explode_features(located, "pickup", "pickup_zone").select(*PICKUP_GOLD_COLUMNS))
        index.release()
    return layers.read("taxi_pickup_gold")


def run_refresh_pipeline(spark: SparkSession, trips_path: str, zones_path: str, database: str,
                         res: int = 9, location: str | None = None, trips_format: str = "parquet",
                         drop: tuple[str, ...] = TT.DEFAULT_DROP) -> DataFrame:
    """:func:`refresh_pickup_gold` over trip files and a folder of zone files."""
    trips = spark.read.format(trips_format).load(trips_path)
    return refresh_pickup_gold(Layers(spark, database, location), trips, Z.read_geojson_folder(spark, zones_path), res, drop)


def refresh_after_each_delivery(layers: Layers, trips: DataFrame, zone_files: DataFrame, res: int = 9) -> DataFrame:
    """Refresh gold once for every zone file (file_name, body, modified_at), as they
    arrived, from the files accepted so far.

    Returns file_name, refreshed, gold_rows and gold_zones: whether the refresh succeeded,
    and the rows and distinct labels that readers then find.  A file that is not one
    complete JSON document is not accepted; other failures are raised."""
    order = [r.file_name for r in zone_files.select("file_name", "modified_at").orderBy("modified_at", "file_name").collect()]
    body = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    broken = zone_files.select("file_name", F.coalesce(F.json_array_length(body) != 1, F.lit(True)).alias("broken"))
    documents = Z.documents_from_table(zone_files).join(broken, "file_name")
    accepted, states = [], []
    state = (0, 0)
    for name in order:
        try:
            gold = refresh_pickup_gold(layers, trips, documents.where(F.col("file_name").isin([*accepted, name])), res, incomplete="broken")
        except IncompleteDocument:
            states.append((name, False, *state))
            continue
        accepted.append(name)
        state = tuple(gold.agg(F.count("*"), F.count_distinct("pickup_zone")).first())
        states.append((name, True, *state))
    return layers.spark.createDataFrame(states, "file_name string, refreshed boolean, gold_rows bigint, gold_zones bigint")

"""Trips labelled with their zones, written as SQL.

The job has three stored tables.  ``zone_outlines`` holds the edges of every usable
zone.  ``cell_pieces`` has one row per grid cell, with the piece of each zone that lies
there; zones are cut one grid row at a time, so a detailed zone is spread over many
tasks.  ``labelled_trips`` looks both ends of a trip up by cell and keeps the pieces
that hold them.  A table that exists is left alone, and each write has a folder of its
own, so a run after a stop makes only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geozone.functions import grid
from geozone.functions import sql as SQLF
from geozone.sources.catalog import _lit, _q, create_database, fresh_folder
from geozone.sources.zones import FOLDER_SCHEMA

OUTLINES = """
    SELECT label, st_edges(shape) AS outline
    FROM (SELECT zone.properties['zone'] AS label, st_geomfromgeojson(zone.geometry) AS shape
          FROM zone_documents LATERAL VIEW explode(features) AS zone)
    WHERE st_ispolygonal(shape)"""

PIECES = """
    SELECT piece.cell, collect_list(named_struct('label', label, 'whole', piece.is_core, 'edges', piece.edges)) AS pieces
    FROM (SELECT label, grid_row_chips(row_number, band, {res}) AS chips
          FROM (SELECT /*+ REPARTITION(row_number, label) */ label, strip.r AS row_number, strip.band AS band
                FROM (SELECT label, grid_rows(outline, {res}) AS strips FROM {outlines})
                LATERAL VIEW explode(strips) AS strip))
    LATERAL VIEW explode(chips) AS piece
    GROUP BY piece.cell"""

LABELLED = """
    WITH ends AS (
        SELECT *, grid_cell(pickup_longitude, pickup_latitude, {res}) AS pickup_cell,
               grid_cell(dropoff_longitude, dropoff_latitude, {res}) AS dropoff_cell,
               st_point(pickup_longitude, pickup_latitude) AS pickup_geom,
               st_point(dropoff_longitude, dropoff_latitude) AS dropoff_geom
        FROM {trips}),
    near AS (
        SELECT ends.*, origin.pieces AS origins, goal.pieces AS goals
        FROM ends JOIN {pieces} AS origin ON origin.cell = pickup_cell JOIN {pieces} AS goal ON goal.cell = dropoff_cell)
    SELECT trip_id, trip_distance, pickup_geom, dropoff_geom, pickup_cell, dropoff_cell,
           origin.label AS pickup_zone, goal.label AS dropoff_zone, st_makeline(pickup_geom, dropoff_geom) AS trip_line
    FROM near LATERAL VIEW explode(origins) AS origin LATERAL VIEW explode(goals) AS goal
    WHERE (origin.whole OR st_contains_edges(origin.edges, pickup_longitude, pickup_latitude))
      AND (goal.whole OR st_contains_edges(goal.edges, dropoff_longitude, dropoff_latitude))"""


def statements(spark: SparkSession, database: str, trips_path: str, zones_path: str, res: int = 9,
               trips_format: str = "parquet") -> list[str]:
    """The SQL text of the job, in order; the database must exist."""
    grid.check_resolution(res)
    name = {t: f"{database}.{t}" for t in ("zone_outlines", "cell_pieces", "labelled_trips")}
    store = lambda t, query: (f"CREATE TABLE IF NOT EXISTS {_q(name[t])} USING parquet "
                              f"LOCATION {_lit(fresh_folder(spark, name[t]))} AS {query}")
    return [
        f"""CREATE OR REPLACE TEMPORARY VIEW zone_documents ({FOLDER_SCHEMA.replace(": ", " ")}) USING json
            OPTIONS (path {_lit(zones_path)}, multiLine 'true', recursiveFileLookup 'true')""",
        store("zone_outlines", OUTLINES),
        store("cell_pieces", PIECES.format(outlines=_q(name["zone_outlines"]), res=res)),
        store("labelled_trips", LABELLED.format(trips=f"{trips_format}.`{trips_path}`", pieces=_q(name["cell_pieces"]), res=res)),
    ]


def run_gold_pipeline_sql(spark: SparkSession, trips_path: str, zones_path: str, database: str,
                          res: int = 9, location: str | None = None, trips_format: str = "parquet") -> DataFrame:
    """Register the SQL functions, run every statement, return the labelled trips."""
    SQLF.register(spark)
    create_database(spark, database, location)
    for statement in statements(spark, database, trips_path, zones_path, res, trips_format):
        spark.sql(statement)
    return spark.table(f"{database}.labelled_trips")

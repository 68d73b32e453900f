"""Demand within zones, written as SQL: each zone's grid chips with shapes and pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geozone.functions import grid
from geozone.functions import sql as SQLF
from geozone.plans.sql_pipeline import PIECES
from geozone.sources.catalog import _lit, _q, create_database, fresh_folder
from geozone.sources.zones import DOCUMENT_SCHEMA

ZONES = """
    SELECT named_struct('file_name', file_name, 'feature_index', feature_index) AS label, zone, shape, st_edges(shape) AS outline
    FROM (SELECT file_name, feature_index, feature.properties['zone'] AS zone, st_geomfromgeojson(feature.geometry) AS shape
          FROM (SELECT file_name, from_json(body, '{schema}', map('mode', 'PERMISSIVE')) AS document FROM {zones})
          LATERAL VIEW posexplode(document.features) AS feature_index, feature
          WHERE document._corrupt_record IS NULL)
    WHERE st_ispolygonal(shape)"""

CHIP_DEMAND = """
    WITH demand AS (
        SELECT piece.label AS label, cell, count(*) AS found
        FROM (SELECT pickup_longitude AS x, pickup_latitude AS y, grid_cell(pickup_longitude, pickup_latitude, {res}) AS cell
              FROM {trips}) JOIN {pieces} USING (cell) LATERAL VIEW explode(pieces) AS piece
        WHERE piece.whole OR st_contains_edges(piece.edges, x, y)
        GROUP BY piece.label, cell),
    chips AS (
        SELECT label, zone, chip.cell, chip.is_core, chip.wkb
        FROM (SELECT /*+ REPARTITION({tasks}, label) */ label, zone, shape FROM {zones}), LATERAL zone_chips(shape, {res}) AS chip)
    SELECT chips.label.file_name, chips.label.feature_index, zone, cell, is_core, wkb, coalesce(found, 0) AS pickups
    FROM chips LEFT JOIN demand USING (label, cell)"""


def chip_demand(spark: SparkSession, trips_path: str, zones_path: str, database: str, location: str | None = None,
                res: int = 9) -> DataFrame:
    """Run the report over Parquet tables of trips and of zone documents (file_name,
    body).  Zones and cell pieces are stored in ``database``.  A point on the seam of two
    cells counts in the one that ``grid_cell`` gives."""
    grid.check_resolution(res)
    SQLF.register(spark)
    create_database(spark, database, location)
    zones, pieces = f"{database}.zone_shapes", f"{database}.shape_pieces"
    for table, query in ((zones, ZONES.format(schema=DOCUMENT_SCHEMA, zones=f"parquet.`{zones_path}`")),
                         (pieces, PIECES.format(outlines=_q(zones), res=res))):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(table)} USING parquet LOCATION {_lit(fresh_folder(spark, table))} AS {query}")
    return spark.sql(CHIP_DEMAND.format(zones=_q(zones), pieces=_q(pieces), trips=f"parquet.`{trips_path}`", res=res,
                                        tasks=spark.conf.get("spark.sql.shuffle.partitions")))

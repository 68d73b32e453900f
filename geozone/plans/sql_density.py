"""Area, perimeter and pickup density of every zone, written as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geozone.functions import grid
from geozone.functions import sql as SQLF
from geozone.plans.sql_pipeline import PIECES
from geozone.sources.catalog import _lit, _q, create_database, fresh_folder
from geozone.sources.zones import DOCUMENT_SCHEMA

MEASURES = """
    SELECT named_struct('file_name', file_name, 'feature_index', feature_index) AS label, zone,
           st_area(shape) AS area, st_length(shape) AS length, st_edges(shape) AS outline
    FROM (SELECT file_name, feature_index, feature.properties['zone'] AS zone, st_geomfromgeojson(feature.geometry) AS shape
          FROM (SELECT file_name, from_json(body, '{schema}', map('mode', 'PERMISSIVE')) AS document FROM {zones})
          LATERAL VIEW posexplode(document.features) AS feature_index, feature
          WHERE document._corrupt_record IS NULL)
    WHERE st_ispolygonal(shape)"""

DENSITY = """
    SELECT label.file_name, label.feature_index, zone, area, length, coalesce(found, 0) AS pickups,
           coalesce(found, 0) / nullif(area, 0) AS pickups_per_area
    FROM {measures} LEFT JOIN (
        SELECT piece.label AS label, count(*) AS found
        FROM (SELECT pickup_longitude AS x, pickup_latitude AS y, grid_cell(pickup_longitude, pickup_latitude, {res}) AS cell
              FROM {trips}) JOIN {pieces} USING (cell) LATERAL VIEW explode(pieces) AS piece
        WHERE piece.whole OR st_contains_edges(piece.edges, x, y)
        GROUP BY piece.label) USING (label)"""


def zone_density(spark: SparkSession, trips_path: str, zones_path: str, database: str, location: str | None = None,
                 res: int = 9) -> DataFrame:
    """Run the report over Parquet tables of trips and of zone documents (file_name,
    body).  Measures and cell pieces are stored in ``database``."""
    grid.check_resolution(res)
    SQLF.register(spark)
    create_database(spark, database, location)
    measures, pieces = f"{database}.zone_measures", f"{database}.measured_pieces"
    for table, query in ((measures, MEASURES.format(schema=DOCUMENT_SCHEMA, zones=f"parquet.`{zones_path}`")),
                         (pieces, PIECES.format(outlines=_q(measures), res=res))):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(table)} USING parquet LOCATION {_lit(fresh_folder(spark, table))} AS {query}")
    return spark.sql(DENSITY.format(measures=_q(measures), pieces=_q(pieces), trips=f"parquet.`{trips_path}`", res=res))

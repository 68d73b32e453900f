"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Tests run these over the same Parquet tables, registered as views named
``taxi_trips``, ``taxi_trips_legacy`` and ``zone_files``, and compare the rows
with the Spark jobs.  The spatial ones use no grid: every candidate zone is
found by bounding box and decided by an even-odd ray cast over all of its
edges, per polygon, with points on an edge counted as outside.
"""

from __future__ import annotations

# Zone features, their usability, and every edge of usable ones.
ZONE_EDGES_CTE = """
docs AS (
  SELECT file_name, json_extract(body, '$.features[*]') AS fl
  FROM zone_files WHERE json_valid(body) AND json_type(body, '$.features') = 'ARRAY'
),
feats AS (
  SELECT file_name, unnest(range(len(fl))) AS feature_index, unnest(fl) AS f FROM docs
),
geo AS (
  SELECT file_name, feature_index,
         json_extract_string(f, '$.properties.zone') AS zone,
         json_extract_string(f, '$.properties.borough') AS borough,
         json_extract_string(f, '$.geometry.type') AS gtype,
         CASE json_extract_string(f, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][][])
         END AS polys
  FROM feats
),
rings AS (
  SELECT file_name, feature_index, part, ring_no, ring
  FROM (SELECT file_name, feature_index, unnest(range(len(polys))) AS part, unnest(polys) AS p FROM geo
        WHERE polys IS NOT NULL AND len(polys) > 0)
  , LATERAL (SELECT unnest(range(len(p))) AS ring_no, unnest(p) AS ring)
),
usable AS (
  SELECT g.file_name, g.feature_index, g.zone, g.borough
  FROM geo g JOIN rings r USING (file_name, feature_index)
  GROUP BY ALL
  HAVING bool_and(len(r.ring) >= 4 AND r.ring[1][1] = r.ring[len(r.ring)][1] AND r.ring[1][2] = r.ring[len(r.ring)][2])
     AND count(*) > 0
),
edges AS (
  SELECT r.file_name, r.feature_index, r.part,
         r.ring[k][1] AS x1, r.ring[k][2] AS y1, r.ring[k + 1][1] AS x2, r.ring[k + 1][2] AS y2
  FROM rings r JOIN usable u USING (file_name, feature_index),
       LATERAL (SELECT unnest(range(1, len(r.ring))) AS k)
),
boxes AS (
  SELECT file_name, feature_index, min(least(x1, x2)) AS min_x, max(greatest(x1, x2)) AS max_x,
         min(least(y1, y2)) AS min_y, max(greatest(y1, y2)) AS max_y
  FROM edges GROUP BY ALL
)
"""


def point_in_zone_cte(points_sql: str) -> str:
    """CTE ``hits(rid, file_name, feature_index)`` for points ``(rid, px, py)``."""
    return ZONE_EDGES_CTE + f""",
pts AS ({points_sql}),
cand AS (
  SELECT p.rid, p.px, p.py, b.file_name, b.feature_index FROM pts p JOIN boxes b
    ON p.px > b.min_x AND p.px < b.max_x AND p.py > b.min_y AND p.py < b.max_y
  WHERE isfinite(p.px) AND isfinite(p.py)
),
per_part AS (
  SELECT c.rid, c.file_name, c.feature_index, e.part,
         sum(CASE WHEN (e.y1 > c.py AND e.y2 <= c.py AND (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) < 0)
                    OR (e.y1 <= c.py AND e.y2 > c.py AND (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) > 0)
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or((e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) = 0
                 AND c.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM cand c JOIN edges e USING (file_name, feature_index)
  GROUP BY ALL
),
hits AS (
  SELECT DISTINCT rid, file_name, feature_index FROM per_part WHERE odd AND NOT on_edge
)
"""


_TRIPS_ROWS = "SELECT row_number() OVER () AS rid, * FROM taxi_trips"

PICKUP_ZONE_JOIN = "WITH trips AS (" + _TRIPS_ROWS + "), " + point_in_zone_cte(
    "SELECT rid, pickup_longitude AS px, pickup_latitude AS py FROM trips").lstrip() + """
SELECT t.trip_id, u.zone AS pickup_zone
FROM hits h JOIN trips t USING (rid) JOIN usable u USING (file_name, feature_index)
"""


DROPOFF_ZONE_JOIN = "WITH trips AS (" + _TRIPS_ROWS + "), " + point_in_zone_cte(
    "SELECT rid, dropoff_longitude AS px, dropoff_latitude AS py FROM trips").lstrip() + """
SELECT t.trip_id, u.zone AS dropoff_zone
FROM hits h JOIN trips t USING (rid) JOIN usable u USING (file_name, feature_index)
"""

LEGACY_PICKUP_ZONE_JOIN = ("WITH trips AS (SELECT row_number() OVER () AS rid, * FROM taxi_trips_legacy), "
                           + point_in_zone_cte("SELECT rid, Start_Lon AS px, Start_Lat AS py FROM trips").lstrip() + """
SELECT t.trip_id, u.zone AS pickup_zone
FROM hits h JOIN trips t USING (rid) JOIN usable u USING (file_name, feature_index)
""")

# both ends: pickup hits and dropoff hits of the same trip row
_BOTH_ENDS = ("WITH trips AS (" + _TRIPS_ROWS + "), "
              + point_in_zone_cte("SELECT rid, pickup_longitude AS px, pickup_latitude AS py FROM trips "
                                  "UNION ALL SELECT -rid, dropoff_longitude, dropoff_latitude FROM trips").lstrip()
              + """,
p AS (SELECT h.rid, u.zone, u.borough FROM hits h JOIN usable u USING (file_name, feature_index) WHERE h.rid > 0),
d AS (SELECT -h.rid AS rid, u.zone, u.borough FROM hits h JOIN usable u USING (file_name, feature_index) WHERE h.rid < 0)
""")

ORIGIN_DESTINATION_JOIN = _BOTH_ENDS + """
SELECT t.trip_id, p.zone AS pickup_zone, d.zone AS dropoff_zone
FROM trips t JOIN p USING (rid) JOIN d USING (rid)
"""

OD_MATRIX = _BOTH_ENDS + """,
pl AS (SELECT DISTINCT rid, zone FROM p WHERE zone IS NOT NULL),
dl AS (SELECT DISTINCT rid, zone FROM d WHERE zone IS NOT NULL)
SELECT pl.zone AS pickup_zone, dl.zone AS dropoff_zone, CAST(count(*) AS BIGINT) AS trips
FROM pl JOIN dl USING (rid) GROUP BY ALL
"""

BOROUGH_OD_MATRIX = _BOTH_ENDS + """,
pl AS (SELECT DISTINCT rid, borough FROM p WHERE borough IS NOT NULL),
dl AS (SELECT DISTINCT rid, borough FROM d WHERE borough IS NOT NULL)
SELECT pl.borough AS pickup_borough, dl.borough AS dropoff_borough, CAST(count(*) AS BIGINT) AS trips
FROM pl JOIN dl USING (rid) GROUP BY ALL
"""

PICKUPS_PER_ZONE = _BOTH_ENDS + """,
pl AS (SELECT DISTINCT rid, zone FROM p WHERE zone IS NOT NULL),
labels AS (SELECT DISTINCT zone FROM usable WHERE zone IS NOT NULL)
SELECT l.zone, CAST(count(pl.rid) AS BIGINT) AS pickups FROM labels l LEFT JOIN pl USING (zone) GROUP BY ALL
"""

DROPOFFS_PER_ZONE = _BOTH_ENDS + """,
dl AS (SELECT DISTINCT rid, zone FROM d WHERE zone IS NOT NULL),
labels AS (SELECT DISTINCT zone FROM usable WHERE zone IS NOT NULL)
SELECT l.zone, CAST(count(dl.rid) AS BIGINT) AS dropoffs FROM labels l LEFT JOIN dl USING (zone) GROUP BY ALL
"""

MULTI_ZONE_MATCHES = "WITH trips AS (" + _TRIPS_ROWS + "), " + point_in_zone_cte(
    "SELECT rid, pickup_longitude AS px, pickup_latitude AS py FROM trips").lstrip() + """
SELECT t.trip_id, CAST(count(*) AS INTEGER) AS match_count,
       list_sort(list(u.zone) FILTER (WHERE u.zone IS NOT NULL)) AS zones
FROM hits h JOIN trips t USING (rid) JOIN usable u USING (file_name, feature_index)
GROUP BY h.rid, t.trip_id HAVING count(*) >= 2
"""

ZONE_LOOKUP = ZONE_EDGES_CTE.replace("docs AS", "WITH docs AS", 1) + """
SELECT g.file_name, CAST(g.feature_index AS INTEGER) AS feature_index,
       json_extract_string(f.f, '$.properties.location_id') AS location_id, g.zone, g.borough,
       (u.file_name IS NOT NULL) AS usable
FROM geo g JOIN feats f USING (file_name, feature_index)
LEFT JOIN usable u USING (file_name, feature_index)
"""

_FINITE = "(({x}) IS NOT NULL AND ({y}) IS NOT NULL AND isfinite({x}) AND isfinite({y}))"


def _problems_sql() -> str:
    p = _FINITE.format(x="pickup_longitude", y="pickup_latitude")
    d = _FINITE.format(x="dropoff_longitude", y="dropoff_latitude")
    rules = [
        ("pickup_missing", f"NOT {p}"),
        ("dropoff_missing", f"NOT {d}"),
        ("pickup_zero", f"{p} AND pickup_longitude = 0 AND pickup_latitude = 0"),
        ("dropoff_zero", f"{d} AND dropoff_longitude = 0 AND dropoff_latitude = 0"),
        ("pickup_out_of_range", f"{p} AND (pickup_longitude < -180 OR pickup_longitude > 180 OR pickup_latitude < -90 OR pickup_latitude > 90)"),
        ("dropoff_out_of_range", f"{d} AND (dropoff_longitude < -180 OR dropoff_longitude > 180 OR dropoff_latitude < -90 OR dropoff_latitude > 90)"),
        ("dropoff_time_missing", "dropoff_datetime IS NULL"),
        ("time_order", "coalesce(dropoff_datetime < pickup_datetime, false)"),
        ("negative_total", "coalesce(total_amount < 0, false)"),
    ]
    items = ", ".join(f"CASE WHEN {c} THEN '{n}' END" for n, c in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


TRIP_VALIDATION = f"""
SELECT trip_id, {_problems_sql()} AS problems, len({_problems_sql()}) = 0 AS valid FROM taxi_trips
"""

LATE_TRIP_RECORDS = """
SELECT trip_id, source_file, pickup_datetime, ingested_at,
       CAST(floor(date_diff('second', pickup_datetime, ingested_at) / 86400) AS BIGINT) AS days_late
FROM taxi_trips WHERE date_diff('second', pickup_datetime, ingested_at) >= 259200
"""

DEDUPE_TRIP_RECORDS = """
SELECT trip_id, versions, ingested_at, source_file, total_amount, tip_amount, pickup_datetime FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY trip_id) AS BIGINT) AS versions,
         row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                            total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, pickup_datetime DESC NULLS LAST) AS rn
  FROM taxi_trips) WHERE rn = 1
"""

MAKE_POINTS = f"""
SELECT trip_id,
  CASE WHEN {_FINITE.format(x="pickup_longitude", y="pickup_latitude")} THEN pickup_longitude END AS pickup_x,
  CASE WHEN {_FINITE.format(x="pickup_longitude", y="pickup_latitude")} THEN pickup_latitude END AS pickup_y,
  CASE WHEN {_FINITE.format(x="dropoff_longitude", y="dropoff_latitude")} THEN dropoff_longitude END AS dropoff_x,
  CASE WHEN {_FINITE.format(x="dropoff_longitude", y="dropoff_latitude")} THEN dropoff_latitude END AS dropoff_y,
  {_FINITE.format(x="pickup_longitude", y="pickup_latitude")} AS pickup_valid,
  {_FINITE.format(x="dropoff_longitude", y="dropoff_latitude")} AS dropoff_valid
FROM taxi_trips
"""

# query name -> reference SQL
ORACLES = {
    "pickup_zone_join": PICKUP_ZONE_JOIN,
    "unindexed_pickup_join": PICKUP_ZONE_JOIN,
    "dropoff_zone_join": DROPOFF_ZONE_JOIN,
    "legacy_pickup_zone_join": LEGACY_PICKUP_ZONE_JOIN,
    "origin_destination_join": ORIGIN_DESTINATION_JOIN,
    "od_matrix": OD_MATRIX,
    "borough_od_matrix": BOROUGH_OD_MATRIX,
    "pickups_per_zone": PICKUPS_PER_ZONE,
    "dropoffs_per_zone": DROPOFFS_PER_ZONE,
    "multi_zone_matches": MULTI_ZONE_MATCHES,
    "zone_lookup": ZONE_LOOKUP,
    "trip_validation": TRIP_VALIDATION,
    "late_trip_records": LATE_TRIP_RECORDS,
    "dedupe_trip_records": DEDUPE_TRIP_RECORDS,
    "make_points": MAKE_POINTS,
}

"""Gold tables kept up to date run after run.

* :class:`IncrementalGold` extends the origin-destination gold table one
  delivery file at a time.  The table is partitioned by ``source_file`` and
  each run overwrites only the partitions of the files it processes (dynamic
  partition overwrite), then records those files in a log table.  A run
  stopped after writing but before logging is completed by the next run,
  which rewrites the same partitions: no file is ever half in the table or in
  it twice.
* :class:`UpsertGold` keeps a pickup-zone gold table keyed by trip id.  Each
  merge labels and stores only those records that are newer than every stored
  version of their trip; the gold table is a view of each trip's newest
  version.  Versions are bucketed by trip id, so a merge shuffles the new
  records alone and rewrites nothing.  A merge that was stopped half way is
  completed by merging the same records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozone.operators.spatial_join import ZoneIndex
from geozone.plans import trip_quality as Q
from geozone.plans.zoning import CURRENT_ENDS, explode_features, label_ends


class IncrementalGold:
    def __init__(self, spark: SparkSession, table: str, log_table: str, index: ZoneIndex):
        self.spark, self.table, self.log, self.index = spark, table, log_table, index
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table}
                      (trip_id BIGINT, pickup_zone STRING, dropoff_zone STRING, source_file STRING)
                      USING parquet PARTITIONED BY (source_file)""")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} (source_file STRING, processed_at TIMESTAMP) USING parquet")

    def pending_files(self, trips: DataFrame) -> DataFrame:
        done = self.spark.table(self.log).select("source_file")
        return trips.select("source_file").distinct().join(done, "source_file", "left_anti")

    def run(self, trips: DataFrame, max_files: int | None = None) -> int:
        """Process files not processed before (at most ``max_files``, oldest
        name first).  Returns how many files were processed."""
        pending = self.pending_files(trips).orderBy("source_file")
        if max_files:
            pending = pending.limit(max_files)
        files = [r[0] for r in pending.collect()]          # file names only: one per delivery
        if not files:
            return 0
        batch = trips.where(F.col("source_file").isin(files))
        lab = label_ends(batch, self.index, CURRENT_ENDS)
        rows = explode_features(explode_features(lab, "pickup", "pickup_zone"), "dropoff", "dropoff_zone")
        # replace only the partitions of these files (insertInto reads the
        # overwrite mode from the session, not from writer options)
        conf = self.spark.conf
        before = conf.get("spark.sql.sources.partitionOverwriteMode")
        conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            (rows.select("trip_id", "pickup_zone", "dropoff_zone", "source_file")
             .write.mode("overwrite").insertInto(self.table))
        finally:
            conf.set("spark.sql.sources.partitionOverwriteMode", before)
        (self.spark.createDataFrame([(f,) for f in files], "source_file string")
         .withColumn("processed_at", F.current_timestamp())
         .write.mode("append").insertInto(self.log))
        return len(files)


class UpsertGold:
    #: Versions of a trip in order, oldest first; the point settles what the rest leaves open.
    ORDER = ("ingested_at", "source_file", "total_amount", "tip_amount", "pickup_datetime", "pickup_longitude", "pickup_latitude")

    def __init__(self, spark: SparkSession, table: str, location: str, index: ZoneIndex, buckets: int = 64):
        self.spark, self.table, self.index, self.buckets = spark, table, index, buckets
        self.versions = f"{table}_versions"

    def merge(self, records: DataFrame) -> None:
        """Merge trip records (any order, repeats allowed) into the table."""
        spark, age = self.spark, F.struct(*self.ORDER)
        new = Q.latest_versions(records.select("trip_id", *self.ORDER).repartition(self.buckets, "trip_id")).drop("versions")
        if spark.catalog.tableExists(self.versions):
            stored = spark.table(self.versions).select(F.col("trip_id").alias("__id"), age.alias("__age"))
            new = new.join(stored.hint("merge"), (F.col("trip_id") == F.col("__id")) & (F.col("__age") >= age), "left_anti")
        rows = (label_ends(new, self.index, CURRENT_ENDS[:1])
                .select("trip_id", *self.ORDER, F.transform("pickup_matches", lambda zone: zone["zone"]).alias("pickup_zones")))
        if not self.index.broadcast:  # then labelling has dealt the rows anew
            rows = rows.repartition(self.buckets, "trip_id")
        rows.write.mode("append").bucketBy(self.buckets, "trip_id").saveAsTable(self.versions)
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {self.table} AS
                      SELECT trip_id, explode(newest.pickup_zones) AS pickup_zone, newest.total_amount, newest.ingested_at
                      FROM (SELECT trip_id, max(struct({", ".join(self.ORDER)}, pickup_zones)) AS newest
                            FROM {self.versions} GROUP BY trip_id)""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

"""Structured Streaming jobs over trip records as they arrive.

* :func:`pickup_zone_stream` labels each arriving record with every zone
  holding its pickup.  The zone index is a static, broadcast side of a
  stream-static join; the file sink and the checkpoint together make the
  output exactly-once, so a stop and restart at any point neither loses nor
  repeats rows.
* :class:`WindowedZoneCounts` counts pickups per zone in 15-minute windows of
  pickup time.  A record counts only when it was ingested no more than the
  allowed lateness after its window's end; that rule is per record, so it is
  applied as a filter and every micro-batch adds its partial counts to a
  table keyed by batch id (rewritten, not appended, on a retry).  A window is
  emitted once, in the micro-batch whose ingestion progress passes its
  lateness bound; when the input is exhausted, :meth:`flush` emits the rest.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozone.functions.clock import epoch_seconds, from_epoch_seconds
from geozone.operators.spatial_join import ZoneIndex
from geozone.plans.zoning import end_labels, explode_features


def trip_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Trip records arriving as Parquet files in ``source_dir``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def pickup_zone_stream(spark: SparkSession, source_dir: str, schema, index: ZoneIndex, output_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start (or resume) the labelling stream; returns the streaming query.

    With ``available_now`` the query processes everything present and stops.
    """
    s = trip_stream(spark, source_dir, schema, max_files_per_trigger)
    located = index.locate(s, "pickup_longitude", "pickup_latitude", "pickup_matches")
    rows = explode_features(located, "pickup", "pickup_zone").select("trip_id", "pickup_zone", "ingested_at")
    w = (rows.writeStream.format("parquet").option("path", output_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


class WindowedZoneCounts:
    """Pickups per zone per 15-minute window, emitted once their lateness bound passed."""

    def __init__(self, spark: SparkSession, index: ZoneIndex, state_dir: str,
                 window_minutes: int = 15, lateness: timedelta = timedelta(days=2)):
        self.spark, self.index = spark, index
        self.window_seconds = window_minutes * 60
        self.lateness_seconds = int(lateness.total_seconds())
        self.partials = f"{state_dir.rstrip('/')}/partials"
        self.progress = f"{state_dir.rstrip('/')}/progress"
        self.emitted = f"{state_dir.rstrip('/')}/emitted"

    def _window_start(self) -> F.Column:
        secs = epoch_seconds("pickup_datetime")
        start = secs - F.pmod(secs, F.lit(self.window_seconds))
        return from_epoch_seconds(start)

    def counted_rows(self, trips: DataFrame) -> DataFrame:
        """Rows that count: one per (record, distinct label), on time."""
        located = self.index.locate(trips, "pickup_longitude", "pickup_latitude", "pickup_matches")
        ws = self._window_start()
        bound = ws + F.make_dt_interval(secs=F.lit(self.window_seconds + self.lateness_seconds))
        return (located.withColumn("window_start", ws).withColumn("__bound", bound)
                .where(F.col("ingested_at") <= F.col("__bound"))
                .withColumn("zone", F.explode(end_labels("pickup")))
                .select("zone", "window_start", "__bound", "ingested_at"))

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing written yet

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.counted_rows(batch)
        part = (rows.groupBy("zone", "window_start", "__bound").agg(F.count(F.lit(1)).alias("pickups"))
                .withColumn("batch_id", F.lit(batch_id)))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.partials))
        seen = batch.agg(F.max("ingested_at").alias("mark")).withColumn("batch_id", F.lit(batch_id))
        (seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.progress))
        self._emit(batch_id, final=False)

    def _emit(self, batch_id: int, final: bool) -> None:
        partials = self._read(self.partials)
        if partials is None:
            return
        partials = partials.where(F.col("batch_id") <= batch_id)
        progress = self._read(self.progress).where(F.col("batch_id") <= batch_id)
        mark_now = progress.agg(F.max("mark")).first()[0]
        mark_before = progress.where(F.col("batch_id") < batch_id).agg(F.max("mark")).first()[0]
        totals = partials.groupBy("zone", "window_start", "__bound").agg(F.sum("pickups").alias("pickups"))
        if final:
            due = totals if mark_now is None else totals.where(F.col("__bound") >= F.lit(mark_now))
        else:
            if mark_now is None:
                return
            due = totals.where(F.col("__bound") < F.lit(mark_now))
            if mark_before is not None:
                due = due.where(F.col("__bound") >= F.lit(mark_before))
        (due.select("zone", "window_start", F.col("pickups").cast("bigint"))
         .withColumn("batch_id", F.lit(batch_id if not final else -1))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self.emitted))

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True):
        w = stream.writeStream.foreachBatch(self._batch).option("checkpointLocation", checkpoint_dir)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def flush(self) -> None:
        """At the end of a bounded input, emit every window not emitted yet."""
        progress = self._read(self.progress)
        if progress is None:
            return
        last = progress.agg(F.max("batch_id")).first()[0]
        self._emit(last, final=True)

    def result(self) -> DataFrame:
        e = self._read(self.emitted)
        return e.select("zone", "window_start", "pickups") if e is not None else None

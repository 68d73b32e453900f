"""Forecast of each zone's daily pickups, to plan cab supply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of demand that a forecast is learned from, and those that show the present level.
HISTORY, RECENT = 84, 28


def forecast_demand(demand: DataFrame, zones: DataFrame, first_day: dt.date, days: int) -> DataFrame:
    """(zone, day, predicted, actual) for every zone of ``zones`` and each of ``days`` days.

    ``demand`` holds zone, day and pickups, without rows for days that had none.  A zone's
    level is the mean of its recent and its longer past, as single days of a quiet zone
    say little.  It is scaled by the share that the weekday has in all zones' pickups.
    Only demand before ``first_day`` is learned from."""
    ago = F.datediff(F.lit(first_day), "day")
    past = demand.where((ago >= 1) & (ago <= HISTORY))
    level = past.groupBy("zone").agg(((F.sum("pickups") / HISTORY + F.sum(F.when(ago <= RECENT, F.col("pickups")).otherwise(0)) / RECENT) / 2).alias("level"))
    weekly = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("pickups").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))  # of seven rows
    weekly = weekly.select("weekday", (7 * share).alias("factor"))
    last_day = first_day + dt.timedelta(days - 1)
    asked = zones.select("zone").distinct().withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    actual = demand.where(F.col("day").between(first_day, last_day)).select("zone", "day", F.col("pickups").alias("actual"))
    factor = F.coalesce("factor", F.lit(0.0))
    return (asked.withColumn("weekday", F.weekday("day")).join(F.broadcast(weekly), "weekday", "left")
            .join(level, "zone", "left").join(actual, ["zone", "day"], "left")
            .select("zone", "day", (F.coalesce("level", F.lit(0.0)) * factor).alias("predicted"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))

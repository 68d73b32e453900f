"""Arithmetic on local times that ignores the session's time zone.

Trip times are wall-clock times without a zone.  Spark's ``timestamp_diff``,
``date_trunc`` and casts to ``timestamp`` read them in the session's zone, so an hour
is lost or gained around daylight saving.  These helpers stay in TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _wall(time: str | Column) -> Column:
    return (F.col(time) if isinstance(time, str) else time).cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, with microseconds, as decimal(18,6)."""
    return (_wall(end) - _wall(start)).cast("interval second").cast("decimal(18,6)")


def epoch_seconds(time: str | Column) -> Column:
    """Whole seconds from 1970 to a wall-clock time."""
    return F.floor(seconds_between(F.expr(EPOCH), time)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def hour_start(time: str | Column) -> Column:
    """The full hour that a wall-clock time lies in."""
    time = _wall(time)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))

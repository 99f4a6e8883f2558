"""Sessionisation of events per key, based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, when

from martflow.functions.times import epoch_micros
from martflow.operators.joins import skew_join

_SLOT = "_slot"


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add `session_start`, the session's earliest `time_col`. Only inactivity longer than `gap` ends a session.

    Events in the same time bucket of width `gap` always share a session. The window therefore runs over a key's
    buckets, whose count is bounded by the time range, rather than over its unbounded number of events.
    """
    gap_micros = gap // timedelta(microseconds=1)
    event_micros = epoch_micros(col(time_col))
    bucketed = events.withColumn(
        _SLOT, event_micros - pmod(event_micros, lit(gap_micros))
    )
    buckets = bucketed.groupBy(key, _SLOT).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy(_SLOT)
    idle_micros = epoch_micros(col("first")) - epoch_micros(lag("last").over(window))
    new_session_start = when(
        idle_micros.isNull() | (idle_micros > gap_micros), col("first")
    )
    session_starts = buckets.withColumn("opening", new_session_start).select(
        key, _SLOT, F.max("opening").over(window).alias("session_start")
    )
    return skew_join(bucketed, session_starts, [key, _SLOT]).drop(_SLOT)

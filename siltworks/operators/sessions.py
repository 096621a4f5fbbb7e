"""Sessionization: split each user's events into sessions wherever the inactivity gap exceeds a threshold.

A user's events in the same time bucket, one threshold wide, always belong to the same session. Events
are therefore pre-aggregated to one span per user and bucket, and only the spans are sorted. This caps
the spans per user (48 a day for a 30-minute gap), however many events a crawler sends.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from siltworks.functions.times import time_bucket, is_within_interval
from siltworks.operators.joins import lookup_join

DEFAULT_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame,
    user_col: str,
    time_col: str,
    measures: Sequence[Column] = (),
    gap: timedelta = DEFAULT_GAP,
) -> DataFrame:
    """Aggregate events by user and time bucket (`slot`) into `session_start`, `session_end` and `measures`.

    Events with a null user are dropped. `measures` are aliased aggregate expressions.
    """
    return (
        events.filter(col(user_col).isNotNull())
        .groupBy(user_col, time_bucket(col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *measures
        )
    )


def number_sessions(
    spans: DataFrame, user_col: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Add `session_no`, starting at 1 per user. Spans that overlap or are at most `gap` apart share a number."""
    user_window = Window.partitionBy(user_col).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        is_within_interval(max_previous_end, col("session_start"), gap), 0
    ).otherwise(1)
    return spans.withColumn("session_no", is_new_session).withColumn(
        "session_no", F.sum("session_no").over(user_window)
    )


def merge_spans(
    spans: DataFrame,
    user_col: str,
    measures: Sequence[Column] = (),
    gap: timedelta = DEFAULT_GAP,
) -> DataFrame:
    """Merge spans into one row per session, with `session_no`, `session_start`, `session_end` and `measures`."""
    return (
        number_sessions(spans, user_col, gap)
        .groupBy(user_col, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *measures
        )
    )


def session_id(user_col: str) -> Column:
    """Return the `session_id` column, formatted as `<user>#<session_no>`."""
    return concat(col(user_col), lit("#"), col("session_no").cast("string")).alias(
        "session_id"
    )


def sessionize(
    events: DataFrame, user_col: str, time_col: str, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Add `session_no`, `session_id` and `session_start` to every event. They are null if the user is null.

    `events` is read twice; pin it if it is expensive to compute.
    """
    spans = number_sessions(
        build_activity_spans(events, user_col, time_col, gap=gap), user_col, gap
    )
    session_start = F.min("session_start").over(
        Window.partitionBy(user_col, "session_no")
    )
    lookup = spans.select(
        user_col,
        "slot",
        "session_no",
        session_id(user_col),
        session_start.alias("session_start"),
    )
    return lookup_join(
        events.withColumn("slot", time_bucket(col(time_col), gap)),
        lookup,
        [user_col, "slot"],
    ).drop("slot")

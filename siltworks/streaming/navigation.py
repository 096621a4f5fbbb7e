"""Streaming jobs for traffic, sessions and abandoned carts. Results stay exact with arbitrarily late log events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from siltworks.functions.times import time_bucket, utc_day, utc_hour, is_within_interval
from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.operators.sessions import DEFAULT_GAP, build_activity_spans, merge_spans
from siltworks.plans.warehouse.marts import CART, PURCHASE
from siltworks.plans.warehouse.staging import LOGS
from siltworks.scratch import pin
from siltworks.sources.day_table import DayPartitionedTable, KeyedTable
from siltworks.streaming.running import materialize_batch, identify_micro_batch

_TRAFFIC_SCHEMA = "hour_start timestamp, event string, events bigint"
_SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, events bigint, purchases bigint"
_CART_SCHEMA = "user_id string, sku string, cart_ts timestamp"
_PURCHASE_SCHEMA = (
    "user_id string, sku string, slot bigint, first_ts timestamp, last_ts timestamp"
)
_CART_KEYS = ["user_id", "sku", "cart_ts"]
_PURCHASE_KEYS = ["user_id", "sku", "slot"]


class HourlyTraffic:
    """Counts events per UTC hour and event type, deduplicated by event ID, type and timestamp."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = KeyedTable(
            spark,
            location,
            _TRAFFIC_SCHEMA,
            utc_day(col("hour_start")),
            ["hour_start", "event"],
        )

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        events = LOGS.usable(lines, ["event_id", "event", "ts"]).dropDuplicates()
        counts = events.groupBy(utc_hour(col("ts")).alias("hour_start"), "event").agg(
            count("*").alias("events")
        )
        return counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, counts: DataFrame, batch_id: int) -> None:
        """Idempotently upsert the hourly totals updated by a micro-batch."""
        self.table.upsert(
            materialize_batch(counts, self.spark),
            identify_micro_batch(counts, batch_id),
        )


class SessionStream:
    """Maintains one row per session, including open sessions. A late event may merge two sessions."""

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = DEFAULT_GAP
    ):
        end_date = utc_day(col("session_end"))
        self.spark = spark
        self.table = KeyedTable(
            spark, location, _SESSION_SCHEMA, end_date, ["user_id", "session_start"]
        )
        self.gap = gap

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        events = (
            LOGS.usable(lines, ["event_id", "user_id", "event", "ts"])
            .dropna()
            .dropDuplicates()
        )
        return events.writeStream.foreachBatch(self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch of deduplicated events into nearby stored sessions."""
        counts = [
            count("*").alias("events"),
            count_if(col("event") == PURCHASE).alias("purchases"),
        ]
        # Materialize even a replayed batch, since evaluating it is what updates the state store.
        spans = materialize_batch(
            build_activity_spans(events, "user_id", "ts", counts, self.gap).drop(
                "slot"
            ),
            self.spark,
        )
        batch = identify_micro_batch(events, batch_id)
        if self.table.changes.has_applied(batch):
            return
        nearby_sessions = self._stored_near(spans).withColumn(
            "stored", struct("session_start", "session_end")
        )
        totals = [F.sum(name).alias(name) for name in ("events", "purchases")]
        # The collected list is bounded: only so many stored sessions fit in a merged session's time range.
        lineage_aggs = [
            collect_list("stored").alias("absorbed"),
            bool_or(isnull("stored")).alias("changed"),
        ]
        merged = merge_spans(
            union_all([spans, nearby_sessions]),
            "user_id",
            [*totals, *lineage_aggs],
            self.gap,
        )
        changed = pin(merged.filter("changed"))
        self.table.upsert(
            changed.select(*spans.columns),
            batch,
            changed.select("user_id", inline("absorbed")),
        )

    def _stored_near(self, spans: DataFrame) -> DataFrame:
        """Return stored sessions within the session gap of the time range covered by each user's new spans.

        Sessions are partitioned by end date, so partitions too old to match the earliest span are pruned.
        """
        first_day = (
            spans.agg(F.min(utc_day(col("session_start")))).first()[0] or date.max
        )
        days = [
            day
            for day in self.table.changes.versions()
            if first_day - day <= self.gap + timedelta(days=1)
        ]
        user_time_ranges = spans.groupBy("user_id").agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        return (
            lookup_join(self.table.read(days), user_time_ranges, ["user_id"], "inner")
            .filter(is_within_interval(col("session_end"), col("earliest"), self.gap))
            .filter(is_within_interval(col("latest"), col("session_start"), self.gap))
            .select(*spans.columns)
        )


class AbandonedCarts:
    """Tracks cart events that are not followed by a purchase for the same user and SKU within `timeout`.

    Only the first and last purchase timestamps are stored per user, SKU and time bucket of length
    `timeout`. A cart is converted if and only if the last purchase in its own bucket, or the first in
    the next bucket, follows it within the timeout.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        timeout: timedelta = timedelta(minutes=60),
    ):
        if timeout < timedelta(seconds=1) or timedelta(days=1) % timeout:
            raise ValueError("The patience must divide a day into whole slots.")
        self.patience = timeout
        self.table = KeyedTable(
            spark,
            f"{location}/carts",
            _CART_SCHEMA,
            utc_day(col("cart_ts")),
            _CART_KEYS,
        )
        slot_day = utc_day(col("first_ts"))
        self.purchases = DayPartitionedTable(
            spark,
            f"{location}/purchases",
            _PURCHASE_SCHEMA,
            slot_day,
            _merge_slot_bounds,
        )

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        events = LOGS.usable(lines, ["user_id", "sku", "event", "ts"]).dropna()
        return events.filter(
            col("event").isin(CART, PURCHASE)
        ).writeStream.foreachBatch(self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently apply a micro-batch of cart and purchase events."""
        batch = identify_micro_batch(events, batch_id)
        if self.table.changes.has_applied(batch):
            return
        events = materialize_batch(events, self.purchases.spark)
        event_ts = col("ts")
        new_purchases = events.filter(col("event") == PURCHASE).withColumns(
            {
                "slot": time_bucket(event_ts, self.patience),
                "first_ts": event_ts,
                "last_ts": event_ts,
            }
        )
        self.purchases.append(_merge_slot_bounds(new_purchases), batch)
        new_carts = events.filter(col("event") == CART).select(
            "user_id", "sku", event_ts.alias("cart_ts")
        )
        affected_days = _with_adjacent_days(self.purchases.days_of(new_purchases), -1)
        carts = union_all(
            [self.table.read(affected_days).withColumn("stored", lit(True)), new_carts]
        )
        slots = self.purchases.read(
            _with_adjacent_days(
                affected_days | self.table.changes.days_of(new_carts), 1
            )
        )
        changed = pin(
            self._judged(carts, slots).filter(col("settled") == col("stored"))
        )
        self.table.upsert(
            changed.filter(~col("settled")), batch, removed=changed.filter("settled")
        )

    def _judged(self, carts: DataFrame, slots: DataFrame) -> DataFrame:
        """Return one row per cart, flagged `stored` if persisted and `settled` if a purchase in `slots` converts it."""
        cart_ts = col("cart_ts")
        cart_slot = time_bucket(cart_ts, self.patience)
        exploded_carts = carts.withColumn(
            "slot", explode(array(cart_slot, cart_slot + 1))
        )
        is_converted = (col("last_ts") >= cart_ts) & is_within_interval(
            cart_ts, col("first_ts"), self.patience
        )
        return (
            lookup_join(exploded_carts, slots, _PURCHASE_KEYS)
            .groupBy(*_CART_KEYS)
            .agg(
                (count_if(is_converted) > 0).alias("settled"),
                (count("stored") > 0).alias("stored"),
            )
        )


def _merge_slot_bounds(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*_PURCHASE_KEYS).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def _with_adjacent_days(days: set[date], offset: int) -> set[date]:
    ordinals = (day.toordinal() + offset for day in days)
    return days | {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }

"""Daily event counts, partitioned by day so that a date range can be backfilled with late-arriving logs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from siltworks.functions.times import utc_day
from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.staging import LOGS
from siltworks.sources.day_table import DayPartitionedTable


class DailyEventCounts:
    """Counts of staged events per UTC day and event type, built from the raw layer."""

    def __init__(self, raw: RawLayer, location: str):
        self.raw = raw
        self.table = DayPartitionedTable(
            raw.spark,
            location,
            "day date, event string, events bigint, reprocessed boolean",
            col("day"),
        )

    def build(self, last_arrival: date | None = None) -> None:
        """Write counts for the logs ingested on or before `last_arrival`, or for all logs if it is omitted."""
        counts = _count_daily_events(self.raw.read(LOGS, last_day=last_arrival))
        self.table.replace_days(counts.withColumn("reprocessed", lit(False)))

    def reprocess(self, first_day: date, last_day: date) -> None:
        """Overwrite the partitions in this inclusive date range with counts from all logs, including late arrivals."""
        counts = _count_daily_events(self.raw.read(LOGS)).filter(
            col("day").between(first_day, last_day)
        )
        days = [
            first_day + timedelta(days=offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        self.table.replace_days(counts.withColumn("reprocessed", lit(True)), days)


def _count_daily_events(lines: DataFrame) -> DataFrame:
    events = LOGS.stage(lines, ["ts", "event"])
    return events.groupBy(utc_day(col("ts")).alias("day"), "event").agg(
        count("*").alias("events")
    )

"""Incrementally update the daily sales table with new and late-arriving transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siltworks.plans.sales.report import (
    GROUP_KEYS,
    merge_sum_exprs,
    group_columns,
    aggregate_by_product_day,
    with_group_keys,
)
from siltworks.sources.day_table import Batch, DayPartitionedTable

_SCHEMA = (
    "product_name string, category string, transaction_day date, "
    "units bigint, priced_units bigint, value decimal(38,2), first_arrival date, last_arrival date"
)


class DailySalesTable:
    """Exact sums for each report group, partitioned by transaction day."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = DayPartitionedTable(
            spark, location, _SCHEMA, col("transaction_day"), _merge_partial_sums
        )

    def merge(self, transactions: DataFrame, products: DataFrame, batch: Batch) -> None:
        """Append only this batch's partial sums. Idempotent: an already committed `batch` is skipped."""
        sums = with_group_keys(
            aggregate_by_product_day(transactions, also_by=["ingest_date"]), products
        )
        ingest_date = col("ingest_date")
        self.table.append(
            _merge_partial_sums(
                sums.withColumns(
                    {"first_arrival": ingest_date, "last_arrival": ingest_date}
                )
            ),
            batch,
        )

    def report(self) -> DataFrame:
        """Return the current report, with each group's category and its first and last ingest dates."""
        return self.table.read().select(
            *group_columns(), "first_arrival", "last_arrival"
        )


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*GROUP_KEYS).agg(
        *merge_sum_exprs(),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival")
    )

"""Streaming jobs that incrementally update sales tables from transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    explode,
    isnotnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from siltworks.functions.times import utc_day
from siltworks.operators.frames import union_all
from siltworks.plans.sales.incremental import DailySalesTable
from siltworks.plans.warehouse.marts import sales_fact
from siltworks.plans.warehouse.staging import REJECTED, TRANSACTIONS
from siltworks.sources.day_table import KeyedTable
from siltworks.sources.tables import store_table
from siltworks.streaming.running import materialize_batch, identify_micro_batch

_FACT_SCHEMA = (
    "transaction_id string, user_id string, sku string, sale_day date, category string, "
    "known_product boolean, quantity int, price decimal(18,2), line_value double"
)


class DailySalesStream:
    """Merges each micro-batch of shop transactions into the daily sales table."""

    def __init__(self, products: DataFrame, location: str):
        self.products = products
        self.sales = DailySalesTable(products.sparkSession, location)

    def __call__(self, transactions: DataFrame) -> DataStreamWriter:
        return transactions.writeStream.foreachBatch(self.apply)

    def apply(self, transactions: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch of transactions."""
        self.sales.merge(
            transactions, self.products, identify_micro_batch(transactions, batch_id)
        )


class SalesFactStream:
    """Applies exported transactions to the sales fact table as inserts, corrections and cancellations.

    Streaming state holds the latest version of each transaction, even if cancelled, and every sale date
    it has had. A stale record therefore cannot restore a cancelled sale, and no batch has to scan the fact table.
    """

    def __init__(self, products: DataFrame, location: str):
        self.spark = products.sparkSession
        self.products = products
        self.rejects = f"{location}/rejected"
        self.table = KeyedTable(
            self.spark,
            f"{location}/fct_sales",
            _FACT_SCHEMA,
            col("sale_day"),
            TRANSACTIONS.key,
        )

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        latest_version = max_by(
            struct(*TRANSACTIONS.columns), struct(*TRANSACTIONS.order)
        ).alias("newest")
        sale_days = collect_set(utc_day(col("sold_at"))).alias("days")
        sales = (
            TRANSACTIONS.usable(lines)
            .groupBy(*TRANSACTIONS.key)
            .agg(latest_version, sale_days)
        )
        rejected = TRANSACTIONS.classify(lines, columns=[]).filter(
            col("fate") == REJECTED
        )
        updates = union_all(
            [sales, rejected.select(struct(*lines.columns).alias("rejected"))]
        )
        return updates.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Idempotently upsert the sales updated by a micro-batch and write its rejected lines."""
        batch = identify_micro_batch(updates, batch_id)
        updates = materialize_batch(updates, self.spark)
        if self.table.changes.has_applied(batch):
            return
        store_table(
            updates.filter(isnotnull("rejected")).select("rejected.*"),
            f"{self.rejects}/batch={batch_id}",
        )
        sales = updates.filter(isnotnull("newest"))
        current_day = when(col("newest.quantity") > 0, utc_day(col("newest.sold_at")))
        stale_day = explode(array_except("days", array(current_day))).alias("sale_day")
        facts = sales_fact(sales.select("newest.*"), self.products)
        self.table.upsert(
            facts, batch, removed=sales.select(*TRANSACTIONS.key, stale_day)
        )

"""Entry points for running the streaming jobs on a directory of source tables.

Each replays its table through the job in several batches, restarting between them, and returns the
output written to a new scratch directory. To stream from a live directory, use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession

from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.staging import (
    LOGS,
    PRODUCTS,
    TRANSACTIONS,
    Source,
    stage_source,
)
from siltworks.scratch import pin, create_scratch_folder
from siltworks.sources.tables import read_payloads, read_table
from siltworks.streaming.landing import RawCollector, summarize_product_files
from siltworks.streaming.navigation import AbandonedCarts, HourlyTraffic, SessionStream
from siltworks.streaming.running import Job, backfill
from siltworks.streaming.sales import DailySalesStream, SalesFactStream


def _replay_lines(spark: SparkSession, data_dir: str, source: Source, job: Job) -> None:
    backfill(job, read_payloads(spark, data_dir, source.input_table), "line_id")


def _collect_to_raw_layer(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    raw = RawLayer(spark, create_scratch_folder(spark, "raw"))
    backfill(
        RawCollector(raw, source),
        read_table(spark, data_dir, source.input_table),
        "line_id",
    )
    return raw.read(source)


def stream_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product files as they arrive and count the valid and corrupt records in each."""
    return summarize_product_files(_collect_to_raw_layer(spark, data_dir, PRODUCTS))


def stream_log_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines, partitioned by ingest date, and return the ingested rows."""
    return _collect_to_raw_layer(spark, data_dir, LOGS).select(
        "line_id", "received_at", "ingest_date", "line"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sales report from a stream of transactions."""
    job = DailySalesStream(
        read_table(spark, data_dir, "shop_products"),
        create_scratch_folder(spark, "sales"),
    )
    backfill(job, read_table(spark, data_dir, "shop_transactions"), "transaction_id")
    return job.sales.report().drop("first_arrival", "last_arrival")


def stream_sales_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sales fact table from a stream of exported transactions, corrections and cancellations."""
    job = SalesFactStream(
        pin(stage_source(spark, data_dir, PRODUCTS, "sku", "category")),
        create_scratch_folder(spark, "warehouse"),
    )
    _replay_lines(spark, data_dir, TRANSACTIONS, job)
    return job.table.read()


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site events per hour and event type, deduplicating redelivered lines."""
    job = HourlyTraffic(spark, create_scratch_folder(spark, "traffic"))
    _replay_lines(spark, data_dir, LOGS, job)
    return job.table.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain user sessions, merging them when late events close a gap."""
    job = SessionStream(spark, create_scratch_folder(spark, "sessions"))
    _replay_lines(spark, data_dir, LOGS, job)
    return job.table.read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were added to a cart but not purchased within an hour."""
    job = AbandonedCarts(spark, create_scratch_folder(spark, "carts"))
    _replay_lines(spark, data_dir, LOGS, job)
    return job.table.read()

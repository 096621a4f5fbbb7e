"""Incremental upserts into the transaction staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from siltworks.plans.warehouse.staging import TRANSACTIONS
from siltworks.sources.day_table import DayPartitionedTable

_SCHEMA = (
    "transaction_id string, user_id string, sku string, sold_at timestamp, quantity int, price decimal(18,2), "
    "channel string, ingest_date date, line_id bigint, first_arrival date"
)


class TransactionTable:
    """Merge-on-read table of the latest valid version of each transaction, including cancellations.

    A correction can apply to a sale from any date, so updating in place would require scanning all
    stored IDs. Instead, each batch appends its versions, partitioned by ingest date. Superseded
    versions are filtered out on read until `compact` deletes them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.versions = DayPartitionedTable(
            spark,
            f"{location}/table",
            _SCHEMA,
            col("ingest_date"),
            _get_latest_versions,
        )
        self.rejects = f"{location}/rejected"

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        """Upsert a batch of exported lines and write the rejected lines under `batch_id`.

        The latest version always takes precedence, so batches can be replayed or arrive out of order.
        """
        staged_df = TRANSACTIONS.stage_with_rejects(
            batch_df, f"{self.rejects}/batch={batch_id}"
        )
        self.versions.append(staged_df.withColumn("first_arrival", col("ingest_date")))

    def read(self) -> DataFrame:
        """Return one row per transaction. `first_arrival` is the ingest date of its first valid version."""
        return _get_latest_versions(self.versions.read())

    def compact(self) -> list[str]:
        """Rewrite the table without superseded versions; see `DayPartitionedTable.compact`."""
        self.versions.replace_days(self.read(), self.versions.versions())
        return self.versions.compact()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    key_columns = TRANSACTIONS.key
    version = struct(
        *(name for name in TRANSACTIONS.columns if name not in key_columns)
    )
    latest_df = versions.groupBy(*key_columns).agg(
        max_by(version, struct(*TRANSACTIONS.order)).alias("version"),
        F.min("first_arrival").alias("first_arrival"),
    )
    return latest_df.select(*key_columns, "version.*", "first_arrival")

"""Ingest the shop's CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.frames import summary_frame
from siltworks.session import map_concurrently
from siltworks.sources.tables import scan_csv_input, store_table


def ingest_csv(
    spark: SparkSession, transactions_path: str, products_path: str, output_dir: str
) -> DataFrame:
    """Write valid records to `shop_<source>.parquet` and malformed ones to `rejected/<source>` under `output_dir`.

    Nothing is written if either input's header is missing a required column. Returns the `loaded` and
    rejected (`set_aside`) record counts for each `source`.
    """
    paths = {"transactions": transactions_path, "products": products_path}
    scans = map_concurrently(
        spark, lambda name: scan_csv_input(spark, f"shop_{name}", paths[name]), paths
    )
    counts = []
    for source, scan in zip(paths, scans):
        store_table(scan.malformed, f"{output_dir}/rejected/{source}")
        loaded_count = store_table(
            scan.rows, f"{output_dir}/shop_{source}.parquet"
        ).count()
        counts.append((source, loaded_count, scan.malformed_count))
    return summary_frame(
        spark, counts, "source string, loaded bigint, set_aside bigint"
    )

"""Input table schemas and helpers for reading and writing Parquet tables."""

import logging
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from siltworks.sources.csv_files import CsvScan, read_csv
from siltworks.sources.files import Location
from siltworks.sources.text_files import read_lines

logger = logging.getLogger(__name__)

SCHEMAS = {
    "shop_transactions": (
        "transaction_id bigint, product_id bigint, user_id bigint, transaction_date string, "
        "quantity int, price decimal(18,2), ingest_date date"
    ),
    "shop_products": "product_id bigint, product_name string, category string",
    "api_pages": "response_id bigint, listing string, page_offset bigint, status int, body string",
    "api_entities": "response_id bigint, url string, ingest_date date, status int, body string",
    "api_species": "response_id bigint, url string, status int, body string",
    "delete_requests": "request_id bigint, target string, name string",
    "transaction_exports": "line_id bigint, ingest_date date, line string",
    "product_files": "line_id bigint, file_name string, ingest_date date, line string",
    "category_tree": "category string, parent string",
    "nav_logs": "line_id bigint, received_at timestamp, line string",
    "partner_feeds": "record_id bigint, partner string, ingest_date date, body string",
}

# Columns that may be missing from CSV input because no sales report uses them.
_OPTIONAL_IN_CSV = {"shop_transactions": ("user_id", "ingest_date")}

# Target size of compressed JSON payloads per parsing task.
_PAYLOAD_BYTES_PER_TASK = 128 * 1024

# Smaller than the default, since predicate pushdown reads or skips whole row groups.
_CLUSTERED_ROW_GROUP_BYTES = 16 * 1024 * 1024


def read_input(
    spark: SparkSession,
    table_name: str,
    location: str,
    input_format: str = "parquet",
    rejects_path: str | None = None,
) -> DataFrame:
    """Read an input table from Parquet files, CSV files with headers or a catalog table.

    Raw payload tables can also be read as `text`, from files with one payload per line.
    Malformed CSV records are written to `rejects_path`, or raise `ValueError` if it is not set.
    """
    if input_format == "parquet":
        return spark.read.schema(SCHEMAS[table_name]).parquet(location)
    if input_format == "csv":
        return _read_checked_csv(spark, table_name, location, rejects_path)
    if input_format == "table":
        return spark.read.table(location)
    if input_format == "text":
        lines = read_lines(spark, location)
        # Feed files are named after the partner, e.g. 2024-01-05/acme.jsonl.
        partner = substring_index("file_name", ".", 1)
        feed_columns = {
            "record_id": col("line_id"),
            "partner": partner,
            "body": col("line"),
        }
        return lines.withColumns(feed_columns).select(
            *StructType.fromDDL(SCHEMAS[table_name]).names
        )
    raise ValueError(
        f"Unknown input format {input_format!r}; use parquet, csv, table or text."
    )


def scan_csv_input(spark: SparkSession, table_name: str, location: str) -> CsvScan:
    """Read an input table from CSV files with headers, separating valid and malformed records."""
    return read_csv(
        spark, location, SCHEMAS[table_name], _OPTIONAL_IN_CSV.get(table_name, ())
    )


def _read_checked_csv(
    spark: SparkSession, table_name: str, location: str, rejects_path: str | None
) -> DataFrame:
    scan = scan_csv_input(spark, table_name, location)
    if scan.malformed_count and not rejects_path:
        raise ValueError(
            f"{location} holds {scan.malformed_count} malformed records; name a place to set them aside."
        )
    if scan.malformed_count:
        logger.warning(
            "%d malformed records of %s are set aside in %s",
            scan.malformed_count,
            location,
            rejects_path,
        )
    if rejects_path:
        store_table(scan.malformed, rejects_path)
    return scan.rows


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return read_input(spark, table_name, f"{data_dir}/{table_name}.parquet")


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON payloads for parallel parsing; see `repartition_for_parsing`."""
    return repartition_for_parsing(
        read_table(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


def repartition_for_parsing(df: DataFrame, location: str) -> DataFrame:
    """Repartition the table read from `location` by its first column if it has too few partitions to use the cores.

    Payloads compress so well that Spark would assign seconds of parsing to a single task. A table
    that already has enough partitions is not shuffled.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        Location(spark, location).size() / _PAYLOAD_BYTES_PER_TASK
    )
    num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    if num_partitions > 1 and 2 * df.rdd.getNumPartitions() <= num_partitions:
        return df.repartition(num_partitions, df.columns[0])
    return df


def store_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at `location` with `df` and return the stored rows."""
    Location(df.sparkSession, location).require_replaceable()
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Atomically write `df` as a new Parquet table and return the stored rows.

    The rows are written to a staging directory next to `location`, which is then renamed. Raises
    `FileExistsError` if `location` exists, to avoid accidentally overwriting an input.
    """
    spark = df.sparkSession
    target = Location(spark, location.rstrip("/"))
    if target.exists():
        raise FileExistsError(location)
    staging_dir = Location(spark, f"{target.path}.draft-{uuid.uuid4().hex}")
    df.write.parquet(staging_dir.path)
    staging_dir.move_to(target)
    return spark.read.schema(df.schema).parquet(location)


def write_clustered(
    df: DataFrame, location: str, cluster_cols: Sequence[str], row_key: Sequence[str]
) -> None:
    """Overwrite `location`, clustering rows so an equality filter on any of `cluster_cols` can skip most data.

    Rows are sorted by `cluster_cols` (list the lowest-cardinality column first), so each Parquet page
    and row group has narrow min/max statistics. Unlike directory partitioning, this distinguishes
    nulls from empty strings and works at any cardinality. `row_key` lets a heavily skewed value
    span multiple files.
    """
    Location(df.sparkSession, location).require_replaceable()
    sort_cols = list(dict.fromkeys([*cluster_cols, *row_key]))
    writer = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write.mode("overwrite")
    )
    writer.option("parquet.block.size", _CLUSTERED_ROW_GROUP_BYTES).parquet(location)

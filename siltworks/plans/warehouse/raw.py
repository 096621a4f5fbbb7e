"""The raw layer: all source rows, stored unmodified and partitioned by source and ingest date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from siltworks.functions.times import utc_day
from siltworks.operators.frames import empty_frame, union_all
from siltworks.plans.warehouse.staging import SOURCES, Source
from siltworks.session import map_concurrently
from siltworks.sources.files import Location
from siltworks.sources.text_files import LINES_SCHEMA, read_day_folders


def with_ingest_date(df: DataFrame) -> DataFrame:
    """Add `ingest_date` as the UTC date of `received_at`, unless the column already exists."""
    return (
        df
        if "ingest_date" in df.columns
        else df.withColumn("ingest_date", utc_day(col("received_at")))
    )


class RawLayer:
    """Raw source data stored as Parquet under `<location>/<source>/ingest_date=<day>`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def folder(self, source: Source) -> str:
        """Return the source's directory path."""
        return f"{self.location}/{source.name}"

    def require_mode(self, source: Source, streamed: bool) -> None:
        """Reject mixing streaming and batch writes, since Spark reads only files listed in a sink's metadata log."""
        source_dir = Location(self.spark, self.folder(source))
        has_log = (source_dir / "_spark_metadata").exists()
        if has_log != streamed and source_dir.names():
            raise ValueError(
                f"{source_dir.path} is already {'filled by a stream' if has_log else 'landed in batches'}."
            )

    def land(self, source: Source, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`, so that the write is idempotent.

        Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
        """
        self.require_mode(source, streamed=False)
        (
            with_ingest_date(df)
            .hint("rebalance", "ingest_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date")
            .parquet(self.folder(source))
        )

    def read(
        self,
        source: Source,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Read a source's raw rows, pruning partitions outside the inclusive date range."""
        schema = with_ingest_date(empty_frame(self.spark, source.schema)).schema
        df = (
            self.spark.read.schema(schema)
            .parquet(self.folder(source))
            .select(*schema.names)
        )
        if first_day:
            df = df.filter(col("ingest_date") >= first_day)
        return df.filter(col("ingest_date") <= last_day) if last_day else df

    def holds(self, source: Source, df: DataFrame) -> bool:
        """Check whether the stored partitions for the dates in `df` contain exactly the rows of `df`."""
        stored_df = self.read(source)
        df = with_ingest_date(df).select(*stored_df.columns)
        hash_columns = [
            expr for name in stored_df.columns for expr in (isnull(name), col(name))
        ]
        matching_partitions_df = stored_df.join(
            df.select("ingest_date").distinct(), "ingest_date", "left_semi"
        )
        return _compute_fingerprint(df, hash_columns) == _compute_fingerprint(
            matching_partitions_df, hash_columns
        )

    def state(self, source: Source) -> tuple[int, str | None]:
        """Return a source's row count and a fingerprint of its file paths for change detection."""
        return _compute_fingerprint(self.read(source), [col("_metadata.file_path")])

    def read_lines(self, source: Source) -> DataFrame:
        """Read the lines written by `ingest_files`, each with its ID, source file and line number."""
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.folder(source))

    def inventory(self) -> DataFrame:
        """Return the row count, null payload count and total payload bytes per source and ingest date."""
        payload_sizes_df = union_all(
            self.read(source).select(
                lit(name).alias("source"),
                "ingest_date",
                octet_length(source.payload).alias("size"),
            )
            for name, source in SOURCES.items()
        )
        return payload_sizes_df.groupBy("source", "ingest_date").agg(
            count("*").alias("records"),
            count_if(isnull("size")).alias("null_payloads"),
            zeroifnull(F.sum("size")).alias("payload_bytes"),
        )


def _compute_fingerprint(
    df: DataFrame, columns: list[Column]
) -> tuple[int, str | None]:
    return tuple(
        df.select(
            count("*"), F.sum(xxhash64(*columns).cast("decimal(38,0)")).cast("string")
        ).first()
    )


def ingest_files(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    location: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> None:
    """Ingest a date range from each source's daily subdirectories into the raw layer at `location`.

    Only line-delimited sources are supported. Re-ingesting a date overwrites its partition and yields the same IDs.
    """
    raw_layer = RawLayer(spark, location)

    def ingest_source(source_name: str) -> None:
        raw_layer.land(
            SOURCES[source_name],
            read_day_folders(spark, source_dirs[source_name], first_day, last_day),
        )

    map_concurrently(spark, ingest_source, source_dirs)

"""Exactly-once streaming ingestion of files into the raw layer."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from siltworks.plans.warehouse.raw import RawLayer, with_ingest_date
from siltworks.plans.warehouse.scans import is_product_record, scan_products
from siltworks.plans.warehouse.staging import Source
from siltworks.sources.files import Location
from siltworks.sources.text_files import number_lines, with_file_metadata
from siltworks.streaming.running import identify_micro_batch


class RawCollector:
    """Appends a source's records to the raw layer, partitioned by ingest date.

    The file sink's metadata log ensures that each batch is committed exactly once.
    """

    def __init__(self, raw: RawLayer, source: Source):
        raw.require_mode(source, streamed=True)
        self.folder = raw.folder(source)

    def __call__(self, records: DataFrame) -> DataStreamWriter:
        writer = with_ingest_date(records).writeStream.partitionBy("ingest_date")
        return writer.format("parquet").option("path", self.folder)


def read_text_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from CSV or log files arriving under `input_dir`, as input for a `LineNumberer`."""
    return with_file_metadata(
        spark.readStream.text(input_dir, recursiveFileLookup=True)
    )


class LineNumberer:
    """Assigns a `line_id` to streamed text lines and writes them as Parquet for downstream jobs.

    IDs increase within a file and across batches. Each batch is published with an atomic rename.
    The output directory is owned by the first stream that writes to it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Location(spark, location)
        self.folder.create()

    def __call__(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._publish)

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        owner_file = self.folder / "_stream.json"
        stream_id = identify_micro_batch(lines, batch_id).stream_id
        if not owner_file.exists():
            owner_file.publish_json(stream_id)
        if owner_file.read_json() != stream_id:
            raise ValueError(
                f"{self.folder.path} belongs to a stream with another checkpoint; use a new output."
            )
        target = self.folder / f"batch-{batch_id}"
        if target.exists():
            return
        first_id = (
            (self.folder / f"batch-{batch_id - 1}" / "_next_id.json").read_json()
            if batch_id
            else 0
        )
        records = number_lines(lines, first_id)
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        records.write.parquet(staging_dir.path)
        next_id = records.agg(coalesce(F.max("line_id") + 1, lit(first_id))).first()[0]
        (staging_dir / "_next_id.json").publish_json(next_id)
        staging_dir.move_to(target)


def summarize_product_files(raw_lines: DataFrame) -> DataFrame:
    """Count the lines, valid records and corrupt records in each ingested product file."""
    return (
        scan_products(raw_lines)
        .groupBy("file_name", "ingest_date")
        .agg(
            count("*").alias("lines"),
            count_if(is_product_record() & ~col("corrupt")).alias("good_records"),
            count_if(is_product_record() & col("corrupt")).alias("corrupt_records"),
        )
    )

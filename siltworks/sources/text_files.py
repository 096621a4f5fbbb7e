"""Read line-delimited text files, such as JSON Lines exports and CSV drops, as numbered records."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    replace,
    unix_date,
    url_decode,
    zeroifnull,
)

from siltworks.functions.times import utc_day
from siltworks.operators.ordered import SUM, aggregate_preceding
from siltworks.scratch import pin, pin_as_table
from siltworks.sources.files import Location

LINES_SCHEMA = (
    "line_id bigint, file_path string, line_no bigint, ingest_date date, line string"
)

# Match a date in the file name or, as a fallback, in the parent directory name.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATE_FOLDER_PATTERN = rf"{_DATE_PATTERN}(?=/[^/]*\z)"

# Size of the line ID range reserved for each date from year 1 to 9999.
_IDS_PER_DAY = 10**12


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add source file metadata to each line of a batch or streaming text read.

    `received_at` is the file's modification time. `ingest_date` is parsed from the file or parent
    directory name, falling back to the UTC date of `received_at`.
    """
    name, path, modified_at = (
        col(f"_metadata.file_{field}")
        for field in ("name", "path", "modification_time")
    )
    path_date = coalesce(
        regexp_substr(name, lit(_DATE_PATTERN)),
        regexp_substr(path, lit(_DATE_FOLDER_PATTERN)),
    )
    return lines.select(
        _percent_decode(name).alias("file_name"),
        _percent_decode(path).alias("file_path"),
        modified_at.alias("received_at"),
        coalesce(path_date.try_cast("date"), utc_day(modified_at)).alias("ingest_date"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def number_lines(
    lines: DataFrame, first_id: Column | int = 0, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `line_no` per file and a `line_id` that increases by date, file and line.

    Expects the output of `with_file_metadata`. IDs start at `first_id` for each group of the `within`
    columns. Only per-block row counts are sorted, and numbering is independent of how files are split.
    """
    block_keys = ["ingest_date", "file_path", "block"]
    indexed = pin(lines.withColumn("row", monotonically_increasing_id()))
    block_sizes = indexed.groupBy(*block_keys).agg(
        F.min("row").alias("first_row"), count("*").alias("size")
    )
    preceding_rows = zeroifnull("before")
    offsets = aggregate_preceding(
        block_sizes, within, block_keys, SUM, col("size"), "before"
    ).select(
        *block_keys,
        "first_row",
        (preceding_rows + first_id).alias("line_id"),
        (
            preceding_rows
            - F.min(preceding_rows).over(Window.partitionBy("file_path"))
            + 1
        ).alias("line_no"),
    )
    id_cols = {
        name: col(name) + (col("row") - col("first_row"))
        for name in ("line_id", "line_no")
    }
    return (
        indexed.join(pin_as_table(offsets).rows, block_keys)
        .withColumns(id_cols)
        .drop("block", "row", "first_row")
    )


def read_lines(
    spark: SparkSession, input_dir: str, day: date | None = None
) -> DataFrame:
    """Recursively read the UTF-8 files under `input_dir` as numbered lines with file metadata.

    If `day` is set, only its `YYYY-MM-DD` subdirectory is listed and read. A line's ID depends only on
    files with the same ingest date, so IDs stay unique and increasing across incremental runs and reruns.
    """
    location = input_dir if day is None else f"{input_dir}/{day.isoformat()}"
    return _number_lines_by_day(
        with_file_metadata(spark.read.text(location, recursiveFileLookup=True))
    )


def read_day_folders(
    spark: SparkSession,
    input_dir: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Like `read_lines`, but read only subdirectories whose names end with a date in the inclusive range.

    `ingest_date` comes from the directory name, regardless of any date in the file names.
    """
    root = Location(spark, input_dir)
    dates = {
        name: name[-10:]
        for name in root.names()
        if re.search(rf"{_DATE_PATTERN}\Z", name)
    }
    paths = [
        (root / name).path
        for name, day in dates.items()
        if first_day.isoformat() <= day <= last_day.isoformat()
    ]
    # If no directory is in range, a glob that matches nothing yields an empty DataFrame with the same schema.
    lines = spark.read.text(
        paths or input_dir,
        recursiveFileLookup=True,
        pathGlobFilter="*" if paths else "/",
    )
    day = regexp_substr(
        "file_path", lit(rf"{_DATE_PATTERN}(?=/)(?!.*{_DATE_PATTERN}/)")
    )
    return _number_lines_by_day(
        with_file_metadata(lines).withColumn("ingest_date", day.cast("date"))
    )


def _number_lines_by_day(lines: DataFrame) -> DataFrame:
    return number_lines(
        lines,
        unix_date("ingest_date").cast("bigint") * _IDS_PER_DAY,
        within=["ingest_date"],
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))

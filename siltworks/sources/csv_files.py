"""Read and write UTF-8 CSV files with headers, preserving whitespace, quotes and line breaks exactly.

Spark's CSV reader and writer both rewrite line breaks inside quoted fields, so this module parses
and formats records with column expressions.
"""

import csv
import io
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from siltworks.functions.text import empty_as_null
from siltworks.operators.frames import with_columns_once, explode_range
from siltworks.operators.joins import lookup_join
from siltworks.scratch import pin_as_table
from siltworks.session import map_concurrently
from siltworks.sources.files import Location
from siltworks.sources.text_files import number_lines, with_file_metadata

LINE_END = "\r\n"

_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^,]*+)'

# The low 33 bits of a monotonically increasing ID hold the row index within its partition.
_PARTITION_ROW_MASK = (1 << 33) - 1

# Enough decimal places to represent any double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


class CsvScan(NamedTuple):
    """The result of a CSV read: typed `rows`, and `malformed` rows with their `file_name`, raw `record` and `reason`."""

    rows: DataFrame
    malformed: DataFrame
    malformed_count: int


def read_csv(
    spark: SparkSession, location: str, schema: str, optional: Collection[str] = ()
) -> CsvScan:
    """Read CSV files against a declared schema, matching each file's columns by exact header name.

    A column missing from a header raises an error, unless it is `optional`, in which case it is null.
    A record is malformed with reason `field_count` if it does not split into as many fields as its header,
    or `bad_value` if a field cannot be cast to its type. Empty fields are null and empty lines are skipped.
    """
    fields = StructType.fromDDL(schema).fields
    lines = number_lines(
        with_file_metadata(
            spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
        )
    )
    headers = lines.filter("line_no = 1").select(
        "file_path", _split_fields(_strip_carriage_return(col("line"))).alias("header")
    )
    headers = pin_as_table(headers).rows
    required = array(
        *(lit(field.name) for field in fields if field.name not in optional)
    )
    missing = headers.select(
        "file_path", array_except(required, coalesce("header", array())).alias("absent")
    )
    if invalid_header := missing.filter(size("absent") > 0).first():
        raise ValueError(
            f"The header of {invalid_header.file_path} lacks {', '.join(invalid_header.absent)}."
        )

    indices = {
        field.name: array_position("header", field.name).cast("int") - 1
        for field in fields
    }
    layout = struct(
        size("header").alias("_width"),
        *(index.alias(name) for name, index in indices.items()),
    )
    layouts = headers.select("file_path", layout.alias("layout"))
    records = lookup_join(
        _merge_multiline_records(lines.filter("line_no > 1")), layouts, ["file_path"]
    )
    records = with_columns_once(
        records.filter("record != ''"), _split_fields(col("record")).alias("fields")
    )
    raw_values = {name: get("fields", col("layout")[name]) for name in indices}
    typed = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in fields
    }
    cast_error = coalesce(
        *(
            when(typed[name].isNull() & raw_values[name].isNotNull(), "bad_value")
            for name in typed
        )
    )
    reason = when(array_size("fields") == col("layout._width"), cast_error).otherwise(
        "field_count"
    )
    error = when(
        reason.isNotNull(), struct("file_name", "record", reason.alias("reason"))
    )
    validated = records.select(
        *(value.alias(name) for name, value in typed.items()), error.alias("_fault")
    )
    materialized, malformed_count = pin_as_table(
        validated, counting=isnotnull("_fault")
    )
    malformed = materialized.filter(isnotnull("_fault")).select("_fault.*")
    return CsvScan(
        materialized.filter(isnull("_fault")).drop("_fault"), malformed, malformed_count
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines split by line breaks inside quoted fields; return `file_path`, `file_name` and `record`.

    Only lines with an odd number of quotes can open or close a multiline field, so only those are sorted,
    and files are still read in parallel splits. These lines alternate between opening and closing. A line
    that cannot open a field, such as one with the stray quote in `5" nail`, always resets the state to closed.
    """
    line = col("line")
    file_columns = ["file_path", "file_name"]
    file_window = Window.partitionBy("file_path").orderBy("line_no")
    odd_quote_lines = lines.filter(
        (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
    ).select(
        "file_path",
        "line_no",
        line.rlike(
            rf"\A(?:{CSV_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
        ).alias("can_open"),
        row_number().over(file_window).alias("turn"),
        lead("line_no").over(file_window).alias("last"),
    )
    rows_since_reset = col("turn") - F.max(
        when(col("can_open"), 0).otherwise(col("turn"))
    ).over(file_window)
    start_lines = (
        odd_quote_lines.withColumn("opens", rows_since_reset % 2 == 1)
        .filter("opens")
        .withColumnRenamed("line_no", "first")
    )
    line_groups = explode_range(
        start_lines, col("first"), col("last"), "line_no"
    ).select("file_path", "line_no", "first")
    tagged_lines = lines.join(
        pin_as_table(line_groups).rows, ["file_path", "line_no"], "left"
    )
    merged_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    multiline_records = (
        tagged_lines.filter(isnotnull("first"))
        .groupBy(*file_columns, "first")
        .agg(merged_text.alias("line"))
        .drop("first")
    )
    records = (
        tagged_lines.filter(isnull("first"))
        .select(*file_columns, "line")
        .unionByName(multiline_records)
    )
    return records.select(*file_columns, _strip_carriage_return(line).alias("record"))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _split_fields(record: Column) -> Column:
    """Split a record into fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return empty_as_null(when(field.startswith('"'), unescaped).otherwise(field))

    terminated = concat(record, lit(","))
    matched_fields = when(
        terminated.rlike(rf"\A(?:{CSV_FIELD_PATTERN},)*+\z"),
        regexp_extract_all(terminated, lit(f"({CSV_FIELD_PATTERN}),")),
    )
    return transform(
        when(record.contains('"'), matched_fields).otherwise(split(record, ",")),
        unquote,
    )


def format_csv_field(value: Column, data_type: DataType) -> Column:
    """Format a value as a CSV field, with minimal quoting and no scientific notation."""
    text = value.cast("string")
    if isinstance(data_type, DoubleType | FloatType):
        fixed_point = call_function(
            "format_number", text.cast("double"), lit(_PLAIN_NUMBER_FORMAT)
        )
        return when(text.contains("E"), fixed_point).otherwise(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return (
        when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
        if data_type == StringType()
        else text
    )


def format_csv_record(df: DataFrame) -> Column:
    """Format each row of `df` as a CSV record, with nulls as empty fields and no line terminator."""
    fields = [
        format_csv_field(df[index], field.dataType)
        for index, field in enumerate(df.schema.fields)
    ]
    return array_join(array(*fields), ",", null_replacement="")


def export_csv(df: DataFrame, location: str, record: Column | None = None) -> int:
    """Overwrite `location` with CSV files, preserving the row order of `df`, and return the record count.

    Every file has a header and CRLF line endings. Each `record`, by default `format_csv_record(df)`, is
    written as a line of text. The part files keep their `.txt` names, because renaming would copy
    them one by one on an object store.
    """
    folder = Location(df.sparkSession, location)
    folder.require_replaceable()
    header = io.StringIO()
    csv.writer(header, lineterminator=LINE_END).writerow(df.columns)
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) == 0
    line = concat(
        when(is_first_row, header.getvalue()).otherwise(""),
        format_csv_record(df) if record is None else record,
    )
    observation = Observation()
    lines = df.observe(observation, count("*").alias("records")).select(
        line.alias("line")
    )
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        location, lineSep=LINE_END
    )
    # Only the first partition produces a file when empty, in which case the header must be written separately.
    first_part = folder.first_match("part-00000-*")
    if first_part.size() == 0:
        first_part.write_text(header.getvalue())
    return observation.get["records"]


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Export each report to `<folder>/<name>` and return the record counts by report name."""
    counts = map_concurrently(
        spark, lambda name: export_csv(reports[name], f"{folder}/{name}"), reports
    )
    return dict(zip(reports, counts))

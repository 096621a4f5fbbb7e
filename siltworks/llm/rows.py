"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Composite key that identifies a document even if `doc_id` is null or duplicated. Rows with equal keys are one document.
DOCUMENT_KEY = ("doc_id", "text_hash")

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key_columns() -> dict[str, Column]:
    """Return the `DOCUMENT_KEY` column expressions for a documents table."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64("text")}


def select_as(df: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, aliasing each to its keyword name."""
    return df.select(*(column.alias(name) for name, column in columns.items()))


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid collisions with temporary columns, and add `columns`."""
    return select_as(df, row=struct("*"), **columns)


def unnest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `columns` replaces the field of the same name or is appended."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def sample_by_hash(
    df: DataFrame, key: str, row_count: int, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest `key` hashes, out of `row_count`. Only about twice as many are sorted."""
    normalized_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2.0**53
    return (
        df.filter(normalized_hash * row_count < 2 * sample_size + 100)
        .orderBy(normalized_hash, key)
        .limit(sample_size)
    )


def with_shuffled_offset(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    size: Column,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `size` within each group, ordered by a seeded hash of `keys`.

    The leading hash bits split each group into evenly sized buckets. Each bucket is summed independently
    and offset by the totals of the preceding buckets, so no task processes a whole group and the rows are
    shuffled once. The result does not depend on the number of buckets. `group_col` must not contain nulls.
    """
    bucket_bits = (
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    sort_hash = xxhash64(lit(seed), *keys)
    bucketed = df.withColumns(
        {"_draw": sort_hash, "_lane": shiftright(sort_hash, 64 - bucket_bits)}
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    bucket_totals = bucketed.groupBy(group_col, "_lane").agg(
        F.sum(size).alias("_total")
    )
    bucket_offsets = bucket_totals.select(
        group_col,
        "_lane",
        sum_preceding(col("_total"), [group_col], ["_lane"]).alias("_start"),
    )
    local_offsets = bucketed.withColumn(
        output_col, sum_preceding(size, [group_col, "_lane"], ["_draw", *keys])
    )
    result = local_offsets.join(bucket_offsets, [group_col, "_lane"]).withColumn(
        output_col, col("_start") + col(output_col)
    )
    return result.drop("_draw", "_lane", "_start")

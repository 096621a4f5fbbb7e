"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

_RANGE_CHUNK_SIZE = 10_000
_NARROW_ROWS_PER_TASK = 1_000_000


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .filter(lit(False))
    )


def summary_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of run metrics, such as row counts per table."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def coalesce_for_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Limit partitions, and so output files, to the greater of the core count and what `num_rows` narrow rows need."""
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            num_rows // _NARROW_ROWS_PER_TASK,
        )
    )


def with_columns_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive aliased columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references
    it, which would parse a payload repeatedly. Such filters are not pushed below a generator.
    """
    return df.select("*", inline(array(struct(*columns))))


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive; rows with an empty range are dropped.

    The range is generated in chunks to avoid materializing one very large array.
    """
    first = first.cast("bigint")
    last = last.cast("bigint")
    chunk_starts = when(first <= last, sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    chunk = sequence(
        col(output_col), least(col(output_col) + _RANGE_CHUNK_SIZE - 1, last)
    )
    return df.withColumn(output_col, explode(chunk_starts)).withColumn(
        output_col, explode(chunk)
    )


def split_by_range(df: DataFrame, column: str, boundaries: Sequence) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of a non-null column. Each boundary is an inclusive lower bound."""
    lower_filters = [lit(True), *(col(column) >= boundary for boundary in boundaries)]
    upper_filters = [*(col(column) < boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]

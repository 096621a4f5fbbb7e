"""Skew-resistant ordered operations per key: running aggregates, as-of joins, ranks and medians.

A window partitioned by a key sorts all rows of that key in one task. These operators instead use
range partitions of about equal size (identified by `_slice`), which split a hot key as needed. Each
partition is scanned independently, then combined with the key's aggregate from earlier partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.scratch import pin


class Aggregator(NamedTuple):
    """An aggregate function and a function that merges two partial results. Null represents empty input."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = Aggregator(F.max, greatest)
MIN = Aggregator(F.min, least)


def _preceding_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg: Aggregator,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the aggregate of `value` over the preceding rows of the same key, sorted by `order`.

    The result is null for the first row of a key. Null keys form their own group. `order` should be
    unique within a key, since tied rows cannot be split across range partitions.
    """
    partitioned = pin(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_slice", *keys).agg(
        agg.aggregate(value).alias("_total")
    )
    prefix_totals = partition_totals.select(
        "_slice",
        *keys,
        agg.aggregate(col("_total"))
        .over(_preceding_window(keys, ["_slice"]))
        .alias("_carried"),
    ).filter(col("_carried").isNotNull())
    partials = partitioned.withColumn(
        output_col,
        agg.aggregate(value).over(_preceding_window(["_slice", *keys], order)),
    )
    # Safe to broadcast: at most one row per partition, since only its first key can start in an earlier one.
    return (
        lookup_join(partials, broadcast(prefix_totals), ["_slice", *keys])
        .withColumn(output_col, agg.combine(col("_carried"), col(output_col)))
        .drop("_slice", "_carried")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at or before the left row's time.

    Each order is a time column followed by tie-breaking id columns; among right rows with the same key
    and time, the highest id is used. Unmatched left rows get nulls. A null key or time on either side
    never matches. Apart from `keys`, the two sides must have different column names.
    """
    (left_time, *left_ids), (right_time, *right_ids) = left_order, right_order
    value_columns = [
        name for name in right.columns if name not in (*keys, *right_order)
    ]
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        col(right_time).alias("_time"),
        struct(*right_order, *value_columns).alias("_offer"),
    )
    timeline = union_all([left.withColumn("_time", col(left_time)), candidates])
    is_left = col("_offer").isNull()
    order = ["_time", is_left, *left_ids, *(f"_offer.{name}" for name in right_ids)]
    matched = aggregate_preceding(timeline, keys, order, MAX, col("_offer"), "_match")
    return matched.filter(is_left).select(*left.columns, "_match.*")


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with `order` and `columns` from the key's next row, or null for its last row."""
    descending_order = [desc(column) for column in order]
    return aggregate_preceding(
        df, keys, descending_order, MIN, struct(*order, *columns), output_col
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the descending rank: 1 plus the number of rows of the same key with a greater `value_col`."""
    counts = df.groupBy(*keys, value_col).count()
    cumulative_counts = aggregate_preceding(
        counts, keys, [desc(value_col)], SUM, col("count"), "_ahead"
    )
    ranks = cumulative_counts.select(
        *keys, value_col, (coalesce("_ahead", lit(0)) + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, [*keys, value_col])


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `keys`, `row_count` and `median`, the exact value at position ceil(n/2) of a key's n sorted rows.

    The result is pinned, ready for a `lookup_join` back to the input.
    """
    counts = df.groupBy(*keys, value_col).count()
    cumulative_counts = aggregate_preceding(
        counts, keys, [value_col], SUM, col("count"), "_below"
    )
    group_sizes = cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("row_count")
    )
    rows_below = coalesce("_below", lit(0))
    is_median = (2 * rows_below < col("row_count")) & (
        2 * (rows_below + col("count")) >= col("row_count")
    )
    return pin(
        lookup_join(cumulative_counts, group_sizes, keys, "inner")
        .filter(is_median)
        .select(*keys, "row_count", col(value_col).alias("median"))
    )

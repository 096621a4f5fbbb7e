"""Deduplication and top-N per key. Rows are reduced map-side, so a hot key shuffles one row (or N) per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by `order`."""
    return _deduplicate_by_key(df, keys, order, min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order`."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first `n` rows of each key, with a 1-based row number in `rank_col`.

    Spark plans a filter on a row number as a window group limit, which drops all but `n` rows per
    key in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

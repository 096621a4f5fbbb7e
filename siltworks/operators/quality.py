"""Data quality checks and cleaning steps for any table or report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    trim,
    when,
    zeroifnull,
)

from siltworks.functions.text import apply_corrections
from siltworks.operators.frames import union_all


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from `columns`. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({name: trim(name) for name in columns})


def replace_values(
    df: DataFrame, column: str, corrections: Mapping[str, str]
) -> DataFrame:
    """Replace the values of `column` that exactly match a key in `corrections`."""
    return df.withColumn(column, apply_corrections(col(column), corrections))


def flag_issues(
    df: DataFrame, rules: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` and the rule name as `issue`, once for each row and rule whose condition is true."""
    issues = array(*(when(is_violated, issue) for issue, is_violated in rules.items()))
    return df.select(*columns, explode(issues).alias("issue")).filter(
        col("issue").isNotNull()
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def compare_results(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare two results on `columns` as multisets, in a single shuffle.

    Returns one row with the totals `rows_before` and `rows_after`, plus `only_before` and `only_after`,
    the number of unmatched rows on each side. Duplicates are matched one-to-one, as in `exceptAll`.
    """
    combined = union_all(
        [before.select(*columns, lit(True).alias("_is_before")), after.select(*columns)]
    )
    counts = combined.groupBy(*columns).agg(
        count("_is_before").alias("_before"),
        count_if(col("_is_before").isNull()).alias("_after"),
    )
    count_diff = col("_before") - col("_after")
    metrics = {
        "rows_before": col("_before"),
        "rows_after": col("_after"),
        "only_before": greatest(count_diff, lit(0)),
        "only_after": greatest(-count_diff, lit(0)),
    }
    return counts.agg(
        *(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `table_name` and row count as `total` (0 if empty), in a single query plan."""
    return union_all(
        table.agg(lit(name).alias("table_name"), count("*").alias("total"))
        for name, table in tables.items()
    )

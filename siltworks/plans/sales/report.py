"""The daily sales report, and the faulty legacy report that it replaces."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from siltworks.functions.categories import category_importance
from siltworks.functions.numbers import line_amount
from siltworks.functions.times import parse_day
from siltworks.operators.frames import with_columns_once
from siltworks.operators.quality import compare_results, flag_issues
from siltworks.scratch import pin
from siltworks.session import map_concurrently
from siltworks.sources.csv_files import export_csv, export_reports

GROUP_KEYS = ["product_name", "category", "transaction_day"]
REPORT_COLUMNS = [
    "product_name",
    "transaction_day",
    "category_importance",
    "total_quantity",
    "total_value",
    "avg_ticket",
]

# The legacy report's category-to-importance mapping, including its two misspellings.
LEGACY_IMPORTANCE = {
    "Electonics": "High",
    "Books": "Medium",
    "Furniture": "Low",
    "Stationery": "Low",
    "Clothing": "Low",
    "toys": "Low",
}


def with_transaction_day(transactions: DataFrame) -> DataFrame:
    """Add `transaction_day`, the UTC day of `transaction_date`, or null if it cannot be parsed."""
    return with_columns_once(
        transactions, parse_day(col("transaction_date")).alias("transaction_day")
    )


def filter_valid_sales(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a positive quantity, regardless of price."""
    return transactions.filter(col("quantity") > 0)


def sales_with_day(transactions: DataFrame) -> DataFrame:
    """Return the valid sales with their `transaction_day`."""
    return with_transaction_day(filter_valid_sales(transactions))


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Left join `product_name` and `category` on `product_id`. Duplicate product rows fan out the sales."""
    return sales.join(
        products.select("product_id", "product_name", "category"), "product_id", "left"
    )


def aggregate_sales(sales: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return, per key, the exact additive sums from which the report's measures are derived."""
    return sales.groupBy(*keys).agg(
        F.sum("quantity").alias("units"),
        F.sum(when(col("price") > 0, col("quantity")).otherwise(0)).alias(
            "priced_units"
        ),
        F.sum(line_amount()).alias("value"),
    )


def merge_sum_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial sums from `aggregate_sales`."""
    return [F.sum(name).alias(name) for name in ("units", "priced_units", "value")]


def measure_columns() -> list[Column]:
    """Return `total_quantity`, `total_value` and `avg_ticket` for the output of `aggregate_sales`.

    `avg_ticket` is the mean price of the priced units. Unpriced units count as sold but are excluded from it.
    """
    value = col("value").cast("double")
    avg_ticket = when(col("priced_units") > 0, value / col("priced_units")).otherwise(
        0.0
    )
    return [
        col("units").alias("total_quantity"),
        value.alias("total_value"),
        avg_ticket.alias("avg_ticket"),
    ]


def aggregate_by_product_day(
    transactions: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid sales by product id, day and any `also_by` columns.

    Pre-aggregating before the product join limits skew: a best seller contributes one row per day.
    """
    return aggregate_sales(
        sales_with_day(transactions), ["product_id", "transaction_day", *also_by]
    )


def with_group_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name and trimmed category."""
    return join_products(sales, products).withColumn("category", trim("category"))


def aggregate_by_group_keys(daily_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Re-aggregate totals per product id and day by product name, trimmed category and day."""
    return (
        with_group_keys(daily_totals, products)
        .groupBy(*GROUP_KEYS)
        .agg(*merge_sum_exprs())
    )


def group_columns() -> list[Column | str]:
    """Return the key, importance and measure columns for the output of `aggregate_by_group_keys`."""
    return [*GROUP_KEYS, category_importance(col("category")), *measure_columns()]


def build_daily_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return quantity, value and average ticket per product name, category and day.

    Sales with unknown products or unparseable dates are kept under null keys. A duplicate product row
    double-counts its sales. The category is a grouping key but not an output column, so rows may look
    like duplicates.
    """
    return (
        aggregate_by_group_keys(aggregate_by_product_day(transactions), products)
        .select(*group_columns())
        .select(*REPORT_COLUMNS)
    )


def build_sale_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the report's underlying line items, each with the value it contributes to its report row."""
    return with_group_keys(sales_with_day(transactions), products).select(
        "transaction_id",
        *GROUP_KEYS,
        category_importance(col("category")),
        "quantity",
        "price",
        line_amount().cast("double").alias("line_value"),
    )


def build_legacy_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the legacy report, bugs included: one row per transaction and distinct product row.

    It applies no filters, does not trim categories and misspells two of them. Because transaction ids
    are unique, its grouping only merges duplicate product rows; these are counted before the join, so
    the transactions need no aggregation.
    """
    product_counts = products.groupBy("product_id", "product_name", "category").agg(
        count("*").alias("copies")
    )
    product_counts = product_counts.select(
        "*", category_importance(col("category"), LEGACY_IMPORTANCE)
    )
    quantity = col("quantity") * coalesce("copies", lit(1))
    value = (col("price") * quantity).cast("double")
    return (
        with_transaction_day(transactions)
        .join(product_counts, "product_id", "left")
        .withColumns(
            {
                "total_quantity": quantity,
                "total_value": value,
                "avg_ticket": try_divide(value, quantity),
            }
        )
        .select(*REPORT_COLUMNS)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by day, then alphabetically by importance, nulls first. The product name breaks ties."""
    return report.orderBy("transaction_day", "category_importance", "product_name")


def flag_suspect_rows(report: DataFrame) -> DataFrame:
    """Return `product_name`, `transaction_day` and `issue` for every data quality rule a report row violates."""
    rules = {
        "null_importance": isnull("category_importance"),
        "zero_value": zeroifnull("total_value") == 0,
        "zero_quantity": zeroifnull("total_quantity") == 0,
    }
    return flag_issues(report, rules, ["product_name", "transaction_day"])


def export_daily_sales(
    transactions: DataFrame, products: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite `output_path` with the sorted daily sales report as CSV, and return the report."""
    report = pin(build_daily_sales(transactions, products))
    export_csv(sort_report(report), output_path)
    return report


class ReportComparison(NamedTuple):
    """A summary of the differences between the legacy and corrected reports, and the flagged legacy rows."""

    summary: DataFrame
    flags: DataFrame


def compare_reports(
    transactions: DataFrame, products: DataFrame, output_dir: str
) -> ReportComparison:
    """Export the legacy report, its flags and the corrected report, and summarize the differences.

    They are written to `before`, `flags_before` and `after` under `output_dir`. The summary is the
    `compare_results` row for all columns except `avg_ticket`, plus the number of flags.
    """
    spark = transactions.sparkSession
    before, after = map_concurrently(
        spark,
        pin,
        [
            build_legacy_sales(transactions, products),
            build_daily_sales(transactions, products),
        ],
    )
    flags = flag_suspect_rows(before)
    row_counts = export_reports(
        spark,
        {"before": before, "flags_before": flags, "after": sort_report(after)},
        output_dir,
    )
    summary = compare_results(
        before, after, [name for name in REPORT_COLUMNS if name != "avg_ticket"]
    )
    return ReportComparison(
        summary.withColumn(
            "flags_before", lit(row_counts["flags_before"]).cast("bigint")
        ),
        flags,
    )

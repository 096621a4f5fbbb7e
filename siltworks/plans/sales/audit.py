"""Detect and repair data quality issues in the sales sources, and measure their impact on the report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from siltworks.functions.categories import (
    CATEGORIES,
    KNOWN_MISSPELLINGS,
    category_importance,
)
from siltworks.functions.numbers import line_amount
from siltworks.functions.text import empty_as_null, fuzzy_match, match_ignore_case
from siltworks.operators.frames import union_all, with_columns_once
from siltworks.operators.joins import lookup_join
from siltworks.operators.quality import flag_issues, trim_columns, replace_values
from siltworks.plans.sales.report import (
    aggregate_by_group_keys,
    aggregate_by_product_day,
    filter_valid_sales,
    with_transaction_day,
)
from siltworks.scratch import pin, pin_as_table
from siltworks.sources.tables import publish_table

MAX_EDIT_DISTANCE = 2


def audit_products(
    products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return `row_key`, `issue` and `suggestion` for every product with a missing or invalid category."""
    trimmed = empty_as_null(trim("category"))
    invalid = products.filter(isnull("category") | ~col("category").isin(*categories))
    suggestion = fuzzy_match(trimmed, categories, MAX_EDIT_DISTANCE)
    with_suggestions = with_columns_once(invalid, suggestion.alias("suggestion"))
    issue = (
        when(trimmed.isNull(), "missing_category")
        .when(trimmed.isin(*categories), "padded")
        .when(match_ignore_case(trimmed, categories).isNotNull(), "wrong_case")
        .when(isnotnull("suggestion"), "misspelled")
        .otherwise("unknown_category")
    )
    return with_suggestions.select(
        col("product_id").alias("row_key"), issue.alias("issue"), "suggestion"
    )


def audit_transactions(transactions: DataFrame) -> DataFrame:
    """Return `row_key` and `issue` for every price and quantity that is zero, negative or missing."""
    rules: dict[str, Column] = {}
    for name in ("price", "quantity"):
        rules |= {
            f"zero_{name}": col(name) == 0,
            f"negative_{name}": col(name) < 0,
            f"missing_{name}": isnull(name),
        }
    return flag_issues(
        transactions.withColumnRenamed("transaction_id", "row_key"), rules, ["row_key"]
    )


def audit_sources(
    transactions: DataFrame, products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the data quality issues in both sources, tagged with `table_name`."""
    audits = {
        "products": audit_products(products, categories),
        "transactions": audit_transactions(transactions),
    }
    return union_all(
        issues.select(lit(name).alias("table_name"), "*")
        for name, issues in audits.items()
    )


def repair_products(
    products: DataFrame, corrections: Mapping[str, str] = KNOWN_MISSPELLINGS
) -> DataFrame:
    """Trim categories, then apply `corrections`. The `changed` column flags modified rows."""
    trimmed = trim_columns(
        products.withColumn("original", col("category")), ["category"]
    )
    repaired = replace_values(trimmed, "category", corrections)
    return repaired.withColumn(
        "changed", ~col("category").eqNullSafe(col("original"))
    ).drop("original")


def store_repaired_products(
    products: DataFrame,
    location: str,
    corrections: Mapping[str, str] = KNOWN_MISSPELLINGS,
) -> DataFrame:
    """Atomically write the repaired products to a new table at `location`."""
    return publish_table(repair_products(products, corrections), location)


def compute_repair_impact(
    transactions: DataFrame,
    products: DataFrame,
    corrections: Mapping[str, str] = KNOWN_MISSPELLINGS,
) -> DataFrame:
    """Return the report's row count and total value per day and importance, before and after the repair."""
    daily_totals = pin(aggregate_by_product_day(transactions))
    versions = {"before": products, "after": repair_products(products, corrections)}
    groups = union_all(
        aggregate_by_group_keys(daily_totals, product_dim).select(
            "transaction_day",
            category_importance(col("category")),
            col("value").alias(version),
        )
        for version, product_dim in versions.items()
    )
    return groups.groupBy("transaction_day", "category_importance").agg(
        *(count(version).alias(f"rows_{version}") for version in versions),
        *(
            zeroifnull(F.sum(version)).cast("double").alias(f"value_{version}")
            for version in versions
        ),
    )


def check_join_integrity(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return sold products whose join key is missing or duplicated in `products`, with true and reported values."""
    product_sales = (
        filter_valid_sales(transactions)
        .groupBy("product_id")
        .agg(count("*").alias("transactions"), F.sum(line_amount()).alias("value"))
    )
    match_count = zeroifnull("count")
    return (
        product_sales.join(products.groupBy("product_id").count(), "product_id", "left")
        .filter(match_count != 1)
        .select(
            "product_id",
            match_count.alias("product_rows"),
            "transactions",
            col("value").cast("double").alias("true_value"),
            (col("value") * greatest(match_count, lit(1)))
            .cast("double")
            .alias("reported_value"),
        )
    )


def compute_date_quality_metrics(transactions: DataFrame) -> DataFrame:
    """Return ingestion and sales metrics for every day from the first ingest date to the last.

    Use these to diagnose a stale report, which can be caused by an ingestion gap, a spike in
    unparseable dates or late-arriving data.
    """
    # One row per (ingest_date, transaction_day), so everything downstream of this scan is small.
    counts = pin(
        with_transaction_day(transactions)
        .groupBy("ingest_date", "transaction_day")
        .count()
    )
    delay = datediff("ingest_date", "transaction_day")
    ingest_metrics = counts.select(
        col("ingest_date").alias("day"),
        col("count").alias("arrived"),
        when(isnull("transaction_day"), col("count")).alias("unreadable"),
        when(delay > 0, col("count")).alias("late"),
        delay.alias("delay"),
    )
    sales = counts.select(
        col("transaction_day").alias("day"), col("count").alias("sold")
    )
    days = counts.agg(
        sequence(
            unix_date(F.min("ingest_date")), unix_date(F.max("ingest_date"))
        ).alias("days")
    )
    date_spine = days.select(explode("days")).select(
        date_from_unix_date("col").alias("day"), lit(True).alias("listed")
    )

    def sum_or_zero(name: str) -> Column:
        return zeroifnull(F.sum(name)).alias(name)

    return (
        union_all([ingest_metrics, sales, date_spine])
        .groupBy("day")
        .agg(
            sum_or_zero("arrived"),
            sum_or_zero("unreadable"),
            sum_or_zero("late"),
            F.max("delay").alias("max_delay_days"),
            sum_or_zero("sold"),
            bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )


def find_duplicate_sales(transactions: DataFrame) -> DataFrame:
    """Return sales that duplicate a lower-ID sale on user, product, quantity, price and raw `transaction_date`."""
    dedup_keys = ["user_id", "product_id", "quantity", "price", "transaction_date"]
    sales = filter_valid_sales(transactions).dropna(subset=["user_id", "product_id"])
    duplicates = (
        sales.groupBy(*dedup_keys)
        .agg(F.min("transaction_id").alias("original_id"), count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
    dated_duplicates = pin_as_table(
        with_transaction_day(duplicates).dropna(subset=["transaction_day"])
    ).rows
    return (
        lookup_join(sales, dated_duplicates, dedup_keys, "inner")
        .filter(col("transaction_id") > col("original_id"))
        .select(
            "transaction_id",
            "original_id",
            line_amount().cast("double").alias("excess_value"),
        )
    )

"""Aggregate tables for the sales, product and funnel dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from siltworks.functions.numbers import line_amount
from siltworks.operators.joins import lookup_join
from siltworks.operators.ordered import with_rank
from siltworks.scratch import pin


def aggregate_sales_totals(sales: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return `transactions`, `quantity` and the exact decimal `value` of sales per key."""
    return sales.groupBy(*keys).agg(
        count("*").alias("transactions"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_amount()).alias("value"),
    )


def sales_by_period_category(fact: DataFrame) -> DataFrame:
    """Return sales per day, week, month and overall, by category and across all categories.

    The fact table is aggregated once, by day and category; only those totals are exploded into the
    eight grouping sets.
    """
    period_starts = {
        "day": col("sale_day"),
        "week": trunc("sale_day", "week"),
        "month": trunc("sale_day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = array(
        *(
            struct(lit(name).alias("period_type"), start.alias("period_start"))
            for name, start in period_starts.items()
        )
    )
    return (
        aggregate_sales_totals(fact, ["sale_day", "category"])
        .select("*", inline(periods))
        .withColumn("is_total", explode(lit([False, True])))
        .groupBy(
            "period_type",
            "period_start",
            "is_total",
            when(~col("is_total"), col("category")).alias("category"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("quantity").alias("quantity"),
            F.sum("value").cast("double").alias("value"),
        )
    )


def product_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return units and revenue of every known or sold sku, with its share and rank within its category."""
    skus = products.select("sku", "product_name", "category").join(
        aggregate_sales_totals(sales, ["sku"]), "sku", "full"
    )
    metrics = pin(
        skus.withColumns(
            {"units": zeroifnull("quantity"), "value": zeroifnull("value")}
        )
    )
    category_revenue = metrics.groupBy("category").agg(
        F.sum("value").cast("double").alias("peer_revenue")
    )
    revenue = col("value").cast("double")
    return lookup_join(
        with_rank(metrics, ["category"], "value", "revenue_rank"),
        category_revenue,
        ["category"],
    ).select(
        "sku",
        "product_name",
        "category",
        "units",
        revenue.alias("revenue"),
        try_divide(revenue, "peer_revenue").alias("revenue_share"),
        "revenue_rank",
    )


def conversion_funnel(daily_funnel: DataFrame) -> DataFrame:
    """Return the user-days at each funnel step, with conversion rates from the previous and the first step."""
    steps = daily_funnel.groupBy("step_no", "step").agg(
        F.sum("users").alias("user_days")
    )
    # The collected list is small: one element per funnel step.
    funnel = steps.agg(sort_array(collect_list(struct(*steps.columns))).alias("steps"))
    user_days_by_step = col("steps.user_days")
    return funnel.select("steps", inline("steps")).select(
        *steps.columns,
        try_divide("user_days", get(user_days_by_step, col("step_no") - 2)).alias(
            "step_rate"
        ),
        try_divide("user_days", get(user_days_by_step, 0)).alias("overall_rate"),
    )

"""Analytics models: the sales fact, the product and user dimensions, and the daily funnel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from siltworks.functions.categories import category_importance
from siltworks.functions.numbers import line_amount
from siltworks.functions.text import empty_as_null
from siltworks.functions.times import utc_day
from siltworks.operators.funnels import compute_funnel_steps
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import latest_per_key
from siltworks.operators.sessions import build_activity_spans, number_sessions
from siltworks.scratch import pin

CART, PURCHASE = "cart", "purchase"
FUNNEL_STEPS = ("view", CART, "checkout", PURCHASE)


def get_dated_sales(transactions: DataFrame) -> DataFrame:
    """Return staged transactions with a positive quantity, adding their UTC `sale_day`."""
    return transactions.filter(col("quantity") > 0).withColumn(
        "sale_day", utc_day(col("sold_at"))
    )


def sales_fact(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sale with its product's current category. Sales with no matching product are retained."""
    product_lookup = products.select("sku", "category", lit(True).alias("known"))
    return lookup_join(get_dated_sales(transactions), product_lookup, ["sku"]).select(
        "transaction_id",
        "user_id",
        "sku",
        "sale_day",
        "category",
        isnotnull("known").alias("known_product"),
        "quantity",
        "price",
        line_amount().cast("double").alias("line_value"),
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Return every staged product with its hierarchy of importance, category and subcategory."""
    hierarchy_columns = ["category_importance", "category", "subcategory"]
    category_path = empty_as_null(concat_ws(" > ", *hierarchy_columns))
    return products.select("*", category_importance(col("category"))).select(
        "sku",
        "product_name",
        *hierarchy_columns,
        category_path.alias("category_path"),
        "list_price",
    )


def build_product_history(valid_products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history; `valid_to` is exclusive and null for the current version.

    Only the last line per SKU and day is kept, so the window functions process at most one row per SKU and day.
    """
    tracked_columns = ["product_name", "category", "subcategory", "list_price"]
    daily_versions = latest_per_key(valid_products, ["sku", "ingest_date"], ["line_id"])
    sku_window = Window.partitionBy("sku").orderBy("ingest_date")
    is_unchanged = struct(*tracked_columns).eqNullSafe(
        lag(struct(*tracked_columns)).over(sku_window)
    )
    return (
        daily_versions.withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(
            "sku",
            col("ingest_date").alias("valid_from"),
            lead("ingest_date").over(sku_window).alias("valid_to"),
            *tracked_columns,
        )
    )


def user_dimension(events: DataFrame) -> DataFrame:
    """Return one row per user with first and last seen timestamps, activity counts and purchase totals."""
    is_purchase = col("event") == PURCHASE
    aggregations = {
        "events": count("*"),
        "purchases": count_if(is_purchase),
        "spend": F.sum(when(is_purchase, col("value"))),
    }
    spans = build_activity_spans(
        events,
        "user_id",
        "ts",
        [expr.alias(name) for name, expr in aggregations.items()],
    )
    return (
        number_sessions(spans, "user_id")
        .groupBy("user_id")
        .agg(
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.sum("events").alias("events"),
            F.max("session_no").alias("sessions"),
            # A 30-minute bucket never crosses midnight, so each span falls entirely on its start date.
            count_distinct(utc_day(col("session_start"))).alias("active_days"),
            F.sum("purchases").alias("purchases"),
            zeroifnull(F.sum("spend")).cast("double").alias("spend"),
        )
    )


def daily_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Count the users who reach each funnel step, in order, within each UTC day."""
    funnel_events = events.filter(isnotnull("user_id") & col("event").isin(*steps))
    dated_events = pin(
        funnel_events.select("user_id", utc_day(col("ts")).alias("day"), "event", "ts")
    )
    step_counts = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            count_if(col("step_no") == step_no).alias("users"),
        )
        for step_no, step in enumerate(steps, start=1)
    ]
    completed_steps = compute_funnel_steps(
        dated_events, ["user_id", "day"], "event", "ts", steps
    )
    return (
        completed_steps.groupBy("day")
        .agg(array(*step_counts).alias("counts"))
        .select("day", inline("counts"))
    )

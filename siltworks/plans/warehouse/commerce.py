"""Cross-source warehouse analytics: discounts, traffic attribution, partner prices and category rollups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, zeroifnull

from siltworks.functions.times import is_within_interval
from siltworks.operators.graphs import transitive_closure
from siltworks.operators.keyed import latest_per_key
from siltworks.operators.ordered import as_of_join
from siltworks.plans.warehouse.dashboards import aggregate_sales_totals


def join_list_prices(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Join each sale to the list price as of its sale day, and compute the discount value."""
    sales_with_list_price = as_of_join(
        sales.select("transaction_id", "sku", "sale_day", "price", "quantity"),
        price_history.select("sku", "valid_from", "list_price"),
        ["sku"],
        left_order=["sale_day", "transaction_id"],
        right_order=["valid_from"],
    )
    price = col("price")
    list_price = col("list_price")
    discount = when(
        (price > 0) & (list_price > 0), (list_price - price) * col("quantity")
    )
    return sales_with_list_price.withColumn(
        "discount_value", discount.cast("double")
    ).drop("quantity")


def attribute_sales_to_traffic(
    sales: DataFrame, events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate sales by day and traffic source, using last-touch attribution within `lookback`."""
    sales_with_last_touch = as_of_join(
        sales.select(
            "transaction_id", "user_id", "sold_at", "sale_day", "price", "quantity"
        ),
        events.select("user_id", "ts", "event_id", "source").dropna(subset=["source"]),
        ["user_id"],
        left_order=["sold_at", "transaction_id"],
        right_order=["ts", "event_id"],
    )
    source = when(
        is_within_interval(col("ts"), col("sold_at"), lookback), col("source")
    )
    return aggregate_sales_totals(
        sales_with_last_touch, ["sale_day", source.alias("source")]
    ).select(
        "sale_day",
        "source",
        "transactions",
        col("value").cast("double").alias("revenue"),
    )


def compare_partner_prices(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the cheapest current in-stock partner offer for every sku in the catalog or in `offers`."""
    latest_offers = latest_per_key(
        offers.drop("lead_days"), ["sku", "partner"], ["ingest_date", "record_id"]
    )
    available = when(
        (col("price") > 0) & (col("stock") > 0), struct("price", "partner")
    )
    best_offers = latest_offers.groupBy("sku").agg(
        count(available).alias("offers"), F.min(available).alias("best")
    )
    ratio = when(
        col("list_price") > 0,
        col("best.price").cast("double") / col("list_price").cast("double"),
    )
    return (
        products.select("sku", "list_price", lit(True).alias("own"))
        .join(best_offers, "sku", "full")
        .select(
            "sku",
            isnotnull("own").alias("in_catalog"),
            "list_price",
            zeroifnull("offers").alias("available_offers"),
            col("best.price").alias("best_price"),
            col("best.partner").alias("best_partner"),
            ratio.alias("price_ratio"),
        )
    )


def roll_up_category_revenue(
    category_tree: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the product count, units and revenue of each category, including all its descendants.

    Sales are pre-aggregated to one row per subcategory, so only those rows are joined to the hierarchy.
    """
    subcategory_totals = (
        products.join(aggregate_sales_totals(sales, ["sku"]), "sku", "left")
        .groupBy(col("subcategory").alias("descendant"))
        .agg(
            count("*").alias("products"),
            F.sum("quantity").alias("units"),
            F.sum("value").alias("value"),
        )
    )
    closure = transitive_closure(category_tree, "category", "parent").withColumnRenamed(
        "ancestor", "category"
    )
    return (
        closure.join(subcategory_totals, "descendant", "left")
        .groupBy("category")
        .agg(
            zeroifnull(F.sum("products")).alias("products"),
            zeroifnull(F.sum("units")).alias("units"),
            zeroifnull(F.sum("value")).cast("double").alias("revenue"),
        )
        .join(category_tree, "category", "left_semi")
    )

"""Sales dashboard analytics: active buyers, price quantiles, best sellers and market basket analysis."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    trim,
    trunc,
)

from siltworks.functions.categories import category_importance
from siltworks.operators.baskets import find_frequent_pairs
from siltworks.operators.joins import lookup_join
from siltworks.plans.sales.report import sales_with_day
from siltworks.scratch import pin

# 2^15 registers give a standard error of about 0.6% in a sketch of 16 KB.
_BUYER_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1/1,000.
_QUANTILE_ACCURACY = 1_000
# Tracking 10,000 products bounds the error of each count at 0.035% of the month's transactions.
_MAX_PRODUCTS_TRACKED = 10_000


def estimate_active_buyers(
    transactions: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows of days, for every day with a sale.

    Sales are aggregated into one HyperLogLog sketch per day, and each window is a union of sketches,
    so no user ids are shuffled.
    """
    sales = sales_with_day(transactions).dropna(subset=["user_id", "transaction_day"])
    daily_sketches = sales.groupBy("transaction_day").agg(
        count("*").alias("transactions"),
        hll_sketch_agg("user_id", _BUYER_SKETCH_BITS).alias("sketch"),
    )
    window_sketches = daily_sketches.withColumn(
        "window_days", explode(lit(list(windows)))
    ).withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
    return (
        window_sketches.groupBy(
            date_add("transaction_day", col("age")).alias("day"), "window_days"
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def estimate_price_quantiles(
    transactions: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the unit prices paid, per month and category importance."""
    priced_sales = sales_with_day(transactions.filter(col("price") > 0)).dropna(
        subset=["transaction_day"]
    )
    product_importance = products.select(
        "product_id", category_importance(trim("category"))
    )
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    monthly_quantiles = (
        priced_sales.join(product_importance, "product_id", "left")
        .groupBy(
            trunc("transaction_day", "month").alias("month"), "category_importance"
        )
        .agg(
            count("*").alias("priced_rows"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("prices"),
        )
    )
    return monthly_quantiles.select(
        "*", explode("prices").alias("percentile", "price")
    ).select("month", "category_importance", "percentile", "priced_rows", "price")


def estimate_best_sellers(
    transactions: DataFrame, share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Return the products that account for at least `share` of each month's sales, in a single pass.

    Uses a frequent-items sketch per month instead of exact counts per product. The threshold is lowered
    by `margin`, which exceeds the sketch's error bound, so there are no false negatives.
    """
    sales = sales_with_day(transactions).dropna(
        subset=["product_id", "transaction_day"]
    )
    k = math.ceil(1 / (share - 2 * margin))
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(k), lit(_MAX_PRODUCTS_TRACKED)
    )
    monthly = sales.groupBy(trunc("transaction_day", "month").alias("month")).agg(
        count("*").alias("month_transactions"), top_products.alias("leaders")
    )
    return monthly.select(
        "month",
        inline("leaders").alias("product_id", "transactions"),
        "month_transactions",
    ).filter(col("transactions") >= (share - margin) * col("month_transactions"))


def find_frequent_product_pairs(
    transactions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return the product pairs found in at least `min_baskets` baskets, with their lift.

    A basket is the set of products that one user bought on one day.
    """
    sales = sales_with_day(transactions).dropna(
        subset=["user_id", "product_id", "transaction_day"]
    )
    basket_key = struct("user_id", "transaction_day").alias("basket")
    basket_items = pin(
        sales.select(basket_key, col("product_id").alias("item")).distinct()
    )
    pairs = find_frequent_pairs(basket_items, min_baskets)
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
            "inner",
        )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("baskets")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        lift.alias("lift"),
    )

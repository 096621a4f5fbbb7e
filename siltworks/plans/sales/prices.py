"""Price outlier detection and imputation of missing prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, when

from siltworks.operators.joins import lookup_join
from siltworks.operators.ordered import as_of_join, lower_median
from siltworks.plans.sales.report import sales_with_day, filter_valid_sales


def find_price_outliers(
    transactions: DataFrame, factor: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return the priced sales at least `factor` times above or below their product's exact median price.

    Products with fewer than `min_sales` priced sales have no reliable median and are excluded.
    """
    priced_sales = filter_valid_sales(transactions).filter(
        (col("price") > 0) & isnotnull("product_id")
    )
    median_prices = lower_median(priced_sales, ["product_id"], "price").filter(
        col("row_count") >= min_sales
    )
    price, median = col("price"), col("median")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(priced_sales, median_prices, ["product_id"], "inner")
        .select(
            "transaction_id",
            "product_id",
            "price",
            median.alias("median_price"),
            direction.alias("direction"),
        )
        .dropna(subset=["direction"])
    )


def impute_missing_prices(transactions: DataFrame) -> DataFrame:
    """Impute null or non-positive sale prices from the product's last known price, and estimate each sale's value.

    The donor record is the product's latest priced sale on or before that day; ties go to the highest id.
    """
    donors = (
        sales_with_day(transactions.filter(col("price") > 0))
        .groupBy("product_id", col("transaction_day").alias("donor_day"))
        .agg(
            F.max("transaction_id").alias("donor_id"),
            max_by("price", "transaction_id").alias("estimated_price"),
        )
    )
    unpriced_sales = sales_with_day(
        transactions.filter(isnull("price") | (col("price") <= 0))
    )
    imputed_sales = as_of_join(
        unpriced_sales.select(
            "transaction_id", "product_id", "transaction_day", "quantity"
        ),
        donors,
        ["product_id"],
        left_order=["transaction_day", "transaction_id"],
        right_order=["donor_day", "donor_id"],
    )
    value = (col("estimated_price") * col("quantity")).cast("double")
    return imputed_sales.select(
        "transaction_id",
        "product_id",
        "transaction_day",
        "donor_id",
        "estimated_price",
        value.alias("estimated_value"),
    )

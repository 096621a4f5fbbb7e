"""Forecast daily units per category using a linear trend with multiplicative weekday seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    regr_slope,
    weekday,
    when,
    zeroifnull,
)

from siltworks.functions.categories import CATEGORIES
from siltworks.plans.sales.report import aggregate_by_product_day, with_group_keys
from siltworks.scratch import pin

# Ridge penalty: the sum of squared deviations of 14 consecutive days, so a two-week slope is shrunk by half.
_SLOPE_PENALTY = 227.5


def aggregate_category_units(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `units` sold per valid `category` and `day`."""
    sums = with_group_keys(aggregate_by_product_day(transactions), products).filter(
        col("category").isin(*CATEGORIES)
    )
    return sums.groupBy("category", col("transaction_day").alias("day")).agg(
        F.sum("units").alias("units")
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add the seasonal `factor`: a weekday's mean shop-wide units divided by the value expected from the trend.

    The trend is estimated within each weekday to avoid confounding it with seasonality.
    """
    by_category = Window.partitionBy("category")
    by_weekday = Window.partitionBy("category", "weekday")
    centred = series.withColumn(
        "centred", col("offset") - avg("offset").over(by_weekday)
    )
    slope = zeroifnull(regr_slope("shop_units", "centred").over(by_category))
    mean = avg("shop_units").over(by_category)
    trend = mean + slope * (
        avg("offset").over(by_weekday) - avg("offset").over(by_category)
    )
    return centred.withColumn(
        "factor", avg("shop_units").over(by_weekday) / greatest(trend, mean / 10)
    )


def forecast_demand(
    transactions: DataFrame,
    products: DataFrame,
    start: date,
    days: int = 14,
    half_life_days: float = 91.0,
) -> DataFrame:
    """Return forecast and actual units per category for `days` days from `start`, training on all earlier sales.

    Weekday seasonality is pooled across categories to reduce noise. A ridge regression is fitted to
    each category's deseasonalized units. Sample weights decay exponentially with a half-life of
    `half_life_days`, and slope shrinkage decreases smoothly with more data. Days with no sales in any
    category are treated as missing data rather than zero demand.
    """
    units = pin(aggregate_category_units(transactions, products))
    history = units.filter(col("day") < start)
    daily_totals = history.groupBy("day").agg(F.sum("units").alias("shop_units"))
    series = (
        daily_totals.withColumn("category", explode(lit(list(CATEGORIES))))
        .join(history, ["category", "day"], "left")
        .withColumns({"weekday": weekday("day"), "offset": datediff("day", lit(start))})
    )
    y = zeroifnull("units") / col("factor")
    # Measure age from the last day with sales, so the latest observation always has weight 1.
    age = F.max("offset").over(Window.partitionBy("category")) - col("offset")
    weight = F.pow(0.5, col("age") / half_life_days)
    t = -col("age").cast("double")

    def weighted_avg(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_avg(t * t) - weighted_avg(t) ** 2
    slope = (weighted_avg(t * y) - weighted_avg(t) * weighted_avg(y)) / (
        variance + _SLOPE_PENALTY / F.sum(weight)
    )
    models = (
        _with_weekday_factor(series)
        .withColumn("age", age)
        .groupBy("category")
        .agg(
            slope.alias("slope"),
            (weighted_avg(y) - slope * weighted_avg(col("offset"))).alias("level"),
            array(
                *(F.max(when(col("weekday") == day, col("factor"))) for day in range(7))
            ).alias("profile"),
        )
    )
    horizon = transactions.sparkSession.range(0, days, numPartitions=1).select(
        col("id").alias("offset"),
        date_add(lit(start), col("id").cast("int")).alias("day"),
        explode(lit(list(CATEGORIES))).alias("category"),
    )
    factor = coalesce(get("profile", weekday("day")), lit(1.0))
    forecast = greatest(
        (col("level") + col("slope") * col("offset")) * factor, lit(0.0)
    )
    return (
        horizon.join(models, "category", "left")
        .join(units, ["category", "day"], "left")
        .select(
            "category",
            "day",
            zeroifnull("units").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )

"""Daily revenue restatements caused by late-arriving, corrected and cancelled transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lag, struct, when

from siltworks.functions.numbers import line_amount
from siltworks.functions.times import utc_day
from siltworks.operators.keyed import latest_per_key

VERSION_COLUMNS = [
    "transaction_id",
    "ingest_date",
    "line_id",
    "sold_at",
    "quantity",
    "price",
]


def compute_restatements(versions: DataFrame) -> DataFrame:
    """Return counts of added, removed and corrected sales, and the restated revenue, per sale date and ingest date.

    The latest version of a transaction on each ingest date is compared with that of its previous ingest date.
    Both windows have at most one row per ingest date in each partition, which bounds their size.
    """
    daily_versions = latest_per_key(
        versions.select(*VERSION_COLUMNS),
        ["transaction_id", "ingest_date"],
        ["line_id"],
    )
    sale = struct(
        utc_day(col("sold_at")).alias("day"), "quantity", line_amount().alias("value")
    )
    sale = when(col("quantity") > 0, sale)
    previous_sale = lag(sale).over(
        Window.partitionBy("transaction_id").orderBy("ingest_date")
    )
    changes = daily_versions.select(
        "ingest_date", sale.alias("new"), previous_sale.alias("old")
    ).filter("not (new <=> old)")
    is_same_day = col("new.day").eqNullSafe(col("old.day"))

    def build_adjustment(side: str, change_type: Column, value: Column) -> Column:
        return struct(
            col(f"{side}.day").alias("sale_day"),
            change_type.alias("kind"),
            value.alias("value"),
        )

    adjustments = array(
        build_adjustment(
            "new", when(is_same_day, "corrected").otherwise("added"), col("new.value")
        ),
        build_adjustment("old", when(~is_same_day, "removed"), -col("old.value")),
    )
    counts = [
        count_if(col("kind") == kind).alias(kind)
        for kind in ("added", "removed", "corrected")
    ]
    return (
        changes.select("ingest_date", inline(adjustments))
        .dropna(subset=["sale_day"])
        .groupBy("sale_day", "ingest_date")
        .agg(*counts, F.sum("value").cast("decimal(38,2)").alias("value_change"))
        .withColumn(
            "value_after",
            F.sum("value_change").over(
                Window.partitionBy("sale_day").orderBy("ingest_date")
            ),
        )
    )

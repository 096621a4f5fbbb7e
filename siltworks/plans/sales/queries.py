"""Entry points for the sales jobs, which read `shop_transactions` and `shop_products` from a data directory.

Jobs that write output use a new scratch folder. To choose the output path, call the underlying
function or use the CLI.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltworks.operators.frames import split_by_range, union_all
from siltworks.operators.joins import lookup_join
from siltworks.operators.quality import find_duplicate_keys
from siltworks.plans.sales import audit, insights, prices, report
from siltworks.plans.sales.incremental import DailySalesTable
from siltworks.scratch import pin, create_scratch_folder
from siltworks.sources.csv_files import format_csv_record, export_csv
from siltworks.sources.day_table import Batch
from siltworks.sources.jdbc import configured_or_embedded
from siltworks.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_products")


def _read_shop_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_transactions(spark, data_dir), _read_products(spark, data_dir)


def _build_before_after_reports(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    shop_tables = _read_shop_tables(spark, data_dir)
    return {
        "before": report.build_legacy_sales(*shop_tables),
        "after": report.build_daily_sales(*shop_tables),
    }


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, value and average ticket per product and day, and export them as CSV."""
    return report.export_daily_sales(
        *_read_shop_tables(spark, data_dir),
        f"{create_scratch_folder(spark, 'sales')}/report",
    )


def daily_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line items of the daily report, to trace an aggregate back to its transactions."""
    return report.build_sale_lines(*_read_shop_tables(spark, data_dir))


def product_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, value and average ticket per product id over all time."""
    product_totals = report.aggregate_sales(
        report.filter_valid_sales(_read_transactions(spark, data_dir)), ["product_id"]
    )
    return product_totals.select("product_id", *report.measure_columns())


def sales_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy report, bugs included, as a baseline for validating the corrected report."""
    return report.build_legacy_sales(*_read_shop_tables(spark, data_dir))


def sales_query_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy and the corrected report, and count the rows in which they differ."""
    return report.compare_reports(
        *_read_shop_tables(spark, data_dir), create_scratch_folder(spark, "sales")
    ).summary


def sales_result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows in either report with a null importance, or a null or zero value or quantity."""
    reports = _build_before_after_reports(spark, data_dir)
    return union_all(
        report.flag_suspect_rows(df).select(lit(name).alias("report"), "*")
        for name, df in reports.items()
    )


def sales_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (product name, day) keys in either report."""
    return union_all(
        find_duplicate_keys(df, ["product_name", "transaction_day"]).select(
            lit(name).alias("report"), "*"
        )
        for name, df in _build_before_after_reports(spark, data_dir).items()
    )


def sales_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid category, price and quantity, with suggested category corrections."""
    return audit.audit_sources(*_read_shop_tables(spark, data_dir))


def product_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products table with its categories trimmed and the known misspellings fixed."""
    return audit.store_repaired_products(
        _read_products(spark, data_dir),
        f"{create_scratch_folder(spark, 'sales')}/products",
    )


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how repairing the products table shifts daily revenue between importance levels."""
    return audit.compute_repair_impact(*_read_shop_tables(spark, data_dir))


def sales_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold products that are missing or duplicated in the products table, and the affected revenue."""
    return audit.check_join_integrity(*_read_shop_tables(spark, data_dir))


def sales_date_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows, unparseable dates, late-arriving rows and sales for every calendar day."""
    return audit.compute_date_quality_metrics(_read_transactions(spark, data_dir))


def sales_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales recorded under a new transaction id."""
    return audit.find_duplicate_sales(_read_transactions(spark, data_dir))


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices at least ten times above or below their product's median."""
    return prices.find_price_outliers(_read_transactions(spark, data_dir))


def unpriced_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of unpriced sales from each product's last known price."""
    return prices.impute_missing_prices(_read_transactions(spark, data_dir))


def _build_incremental_sales_table(
    spark: SparkSession, data_dir: str, starts: tuple[date, ...]
) -> DailySalesTable:
    transactions, products = _read_shop_tables(spark, data_dir)
    sales_table = DailySalesTable(spark, create_scratch_folder(spark, "sales"))
    for batch_index, batch in enumerate(
        split_by_range(transactions, "ingest_date", starts)
    ):
        sales_table.merge(batch, products, Batch(f"arrivals-{batch_index}"))
    return sales_table


def products_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products table as CSV, and return the record written for each product."""
    products = _read_products(spark, data_dir)
    export_csv(products, f"{create_scratch_folder(spark, 'sales')}/products")
    return products.select("product_id", format_csv_record(products).alias("record"))


def database_sales_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both tables into the configured database, read them back in parallel and join them."""
    tables = dict(zip(["transactions", "products"], _read_shop_tables(spark, data_dir)))
    with configured_or_embedded(spark) as database, database.copies_of(
        tables
    ) as db_tables:
        transactions = database.read_table(
            db_tables["transactions"], split_by="transaction_id"
        )
        products = database.read_table(db_tables["products"], split_by="product_id")
        sales = report.join_products(transactions, products)
        return pin(
            sales.select(
                "transaction_id",
                "product_id",
                "transaction_date",
                "quantity",
                "price",
                "product_name",
                "category",
            )
        )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products that users buy on the same day, with their lift."""
    return insights.find_frequent_product_pairs(_read_transactions(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 7 and 28 days."""
    return insights.estimate_active_buyers(_read_transactions(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of prices paid, per month and importance."""
    return insights.estimate_price_quantiles(*_read_shop_tables(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of a month's sales."""
    return insights.estimate_best_sellers(_read_transactions(spark, data_dir))

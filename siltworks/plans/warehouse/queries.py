"""Entry points for the warehouse jobs, which run on a directory of source tables.

The source tables are `transaction_exports`, `product_files`, `nav_logs`, `partner_feeds` and `category_tree`.
Jobs that write output use a new scratch directory. To set the output location, call the underlying
function or use the CLI.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.frames import split_by_range, union_all
from siltworks.operators.graphs import resolve_paths
from siltworks.plans.warehouse import (
    commerce,
    dashboards,
    marts,
    monitoring,
    scans,
    visitors,
)
from siltworks.plans.warehouse.merge import TransactionTable
from siltworks.plans.warehouse.raw import RawLayer, with_ingest_date
from siltworks.plans.warehouse.refresh import Warehouse
from siltworks.plans.warehouse.reprocess import DailyEventCounts
from siltworks.plans.warehouse.restatements import VERSION_COLUMNS, compute_restatements
from siltworks.plans.warehouse.staging import (
    LOGS,
    OFFERS,
    PRODUCTS,
    SOURCES,
    TRANSACTIONS,
    Source,
    stage_source,
    with_session_ids,
)
from siltworks.scratch import pin, create_scratch_folder
from siltworks.session import map_concurrently
from siltworks.sources.tables import read_payloads, read_table, store_table


def _read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return read_payloads(spark, data_dir, source.input_table)


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, source.input_table)
        for name, source in SOURCES.items()
    }


def _read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return marts.get_dated_sales(
        stage_source(
            spark, data_dir, TRANSACTIONS, "sold_at", "quantity", "price", *columns
        )
    )


def _build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.sales_fact(
        stage_source(spark, data_dir, TRANSACTIONS),
        stage_source(spark, data_dir, PRODUCTS, "sku", "category"),
    )


def _build_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_funnel(
        stage_source(spark, data_dir, LOGS, "user_id", "ts", "event")
    )


def _stored(table: DataFrame, name: str) -> DataFrame:
    return store_table(
        table, f"{create_scratch_folder(table.sparkSession, 'warehouse')}/{name}"
    )


def _materialize_staging(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    rejects_path = f"{create_scratch_folder(spark, 'warehouse')}/rejected"
    return _stored(
        source.stage_with_rejects(_read_raw(spark, data_dir, source), rejects_path),
        source.staging_table,
    )


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four sources unmodified, partitioned by ingest date, and return per-partition statistics."""
    raw_layer = RawLayer(spark, create_scratch_folder(spark, "raw"))
    inputs = _read_inputs(spark, data_dir)
    map_concurrently(
        spark, lambda name: raw_layer.land(SOURCES[name], inputs[name]), inputs
    )
    return raw_layer.inventory()


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all fifteen warehouse tables and return their row counts."""
    return (
        Warehouse(spark, create_scratch_folder(spark, "warehouse"))
        .refresh(_read_inputs(spark, data_dir))
        .drop("refreshed")
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue changes between exports due to late, corrected and cancelled transactions."""
    return compute_restatements(
        TRANSACTIONS.usable(_read_raw(spark, data_dir, TRANSACTIONS), VERSION_COLUMNS)
    )


def transaction_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported line into a typed transaction record."""
    return scans.scan_transactions(_read_raw(spark, data_dir, TRANSACTIONS)).drop(
        "line"
    )


def product_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all product CSV records and write malformed lines, with their file names, to a separate table."""
    lines = _read_raw(spark, data_dir, PRODUCTS)
    records = pin(scans.scan_products(lines.filter(scans.is_product_record())))
    _stored(records.filter("corrupt").select(*lines.columns), "corrupt")
    return records.drop("file_name", "line")


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest valid version of each transaction and write rejected lines separately."""
    return _materialize_staging(spark, data_dir, TRANSACTIONS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest row per SKU with a normalized category and write rejected lines separately."""
    return _materialize_staging(spark, data_dir, PRODUCTS)


def stg_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first occurrence of each navigation event and write rejected lines separately."""
    return _materialize_staging(spark, data_dir, LOGS)


def stg_partner_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all partner offers in a common schema and write rejected payloads separately."""
    return _materialize_staging(spark, data_dir, OFFERS)


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the navigation events."""
    return with_session_ids(
        stage_source(spark, data_dir, LOGS, "event_id", "user_id", "ts")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and staging row counts per source and ingest date."""
    return monitoring.reconcile_layers(
        {name: _read_raw(spark, data_dir, source) for name, source in SOURCES.items()}
    )


def staging_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected in staging, grouped by source and missing required fields."""
    return monitoring.count_reject_reasons(
        {name: _read_raw(spark, data_dir, source) for name, source in SOURCES.items()}
    )


def partner_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partner's fields and JSON types with their first and last seen dates."""
    return monitoring.profile_schema_drift(_read_raw(spark, data_dir, OFFERS))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and list price."""
    return marts.build_product_history(
        PRODUCTS.usable(_read_raw(spark, data_dir, PRODUCTS))
    )


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales fact table, with one row per transaction."""
    return _stored(_build_sales_fact(spark, data_dir), "fct_sales")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension."""
    return _stored(
        marts.product_dimension(stage_source(spark, data_dir, PRODUCTS)), "dim_products"
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the user dimension with each user's behavioural profile."""
    return _stored(
        marts.user_dimension(
            stage_source(spark, data_dir, LOGS, "user_id", "ts", "event", "value")
        ),
        "dim_users",
    )


def agg_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily funnel from view to purchase."""
    return _stored(_build_daily_funnel(spark, data_dir), "agg_navigation")


def sales_by_period_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, week, month and category, with totals."""
    return dashboards.sales_by_period_category(_build_sales_fact(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's units sold, revenue, and revenue share and rank within its category."""
    products = stage_source(
        spark, data_dir, PRODUCTS, "sku", "product_name", "category"
    )
    return dashboards.product_performance(_read_sales(spark, data_dir, "sku"), products)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step-to-step and overall conversion rates."""
    return dashboards.conversion_funnel(_build_daily_funnel(spark, data_dir))


def sales_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with the list price in effect on its sale date."""
    return commerce.join_list_prices(
        _read_sales(spark, data_dir, "transaction_id", "sku"),
        product_history(spark, data_dir),
    )


def sales_traffic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per traffic source using last-touch attribution."""
    events = stage_source(spark, data_dir, LOGS, "event_id", "user_id", "ts", "source")
    return commerce.attribute_sales_to_traffic(
        _read_sales(spark, data_dir, "transaction_id", "user_id"), events
    )


def partner_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's list price with the cheapest available partner offer."""
    products = stage_source(spark, data_dir, PRODUCTS, "sku", "list_price")
    return commerce.compare_partner_prices(
        products, stage_source(spark, data_dir, OFFERS)
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each category's path from the root and flag orphans and cycles."""
    return resolve_paths(
        read_table(spark, data_dir, "category_tree"), "category", "parent"
    )


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, units and revenue through the category hierarchy."""
    tree = read_table(spark, data_dir, "category_tree")
    products = stage_source(spark, data_dir, PRODUCTS, "sku", "subcategory")
    return commerce.roll_up_category_revenue(
        tree, products, _read_sales(spark, data_dir, "sku")
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention, with cohorts defined by week of first visit."""
    return visitors.build_retention_cohorts(
        stage_source(spark, data_dir, LOGS, "user_id", "ts")
    )


def visitor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve linked user accounts and devices to visitor identities."""
    return visitors.resolve_visitor_identities(
        stage_source(spark, data_dir, LOGS, "user_id", "device_id")
    )


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase within ten steps of each page."""
    events = stage_source(
        spark, data_dir, LOGS, "event_id", "user_id", "ts", "event", "page"
    )
    return visitors.compute_page_purchase_probability(with_session_ids(events))

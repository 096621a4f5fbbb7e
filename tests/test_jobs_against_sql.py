"""Check that every job with an exact expected result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from siltworks.plans.catalog import duckdb_sql as catalog_sql
from siltworks.plans.catalog import queries as catalog
from siltworks.plans.sales import duckdb_sql as sales_sql
from siltworks.plans.sales import queries as sales
from siltworks.plans.warehouse import duckdb_sql as warehouse_sql
from siltworks.plans.warehouse import queries as warehouse
from siltworks.streaming import duckdb_sql as streaming_sql
from siltworks.streaming import queries as streaming
from tests.helpers import assert_matches_sql, connect_duckdb

SQL_BY_JOB = {
    sales.daily_sales_report: sales_sql.DAILY_SALES,
    sales.daily_sales_lines: sales_sql.SALE_LINES,
    sales.product_average_ticket: sales_sql.PRODUCT_TICKETS,
    sales.sales_per_transaction: sales_sql.LEGACY_SALES,
    sales.sales_query_comparison: sales_sql.REPORT_COMPARISON,
    sales.sales_result_flags: sales_sql.REPORT_FLAGS,
    sales.sales_grain_check: sales_sql.DUPLICATE_REPORT_KEYS,
    sales.sales_source_audit: sales_sql.SOURCE_DEFECTS,
    sales.product_category_repair: sales_sql.REPAIRED_PRODUCTS,
    sales.sales_repair_impact: sales_sql.REPAIR_IMPACT,
    sales.sales_join_integrity: sales_sql.JOIN_INTEGRITY_VIOLATIONS,
    sales.sales_date_health: sales_sql.DATE_QUALITY_METRICS,
    sales.sales_double_entries: sales_sql.DUPLICATE_SALES,
    sales.sales_price_outliers: sales_sql.PRICE_OUTLIERS,
    sales.unpriced_sales_estimate: sales_sql.UNPRICED_ESTIMATES,
    sales.products_csv_export: sales_sql.PRODUCT_CSV_RECORDS,
    sales.database_sales_read: sales_sql.SALES_WITH_PRODUCTS,
    sales.products_bought_together: sales_sql.PAIRS_BOUGHT_TOGETHER,
    catalog.rest_paged_scan: catalog_sql.LISTED_ENTRIES,
    catalog.aborted_listings: catalog_sql.FAILED_PAGES,
    catalog.rest_fetch_retries: catalog_sql.FETCH_ATTEMPTS,
    catalog.parse_documents: catalog_sql.PARSED_DOCUMENTS,
    catalog.species_generation_lookup: catalog_sql.SPECIES_LOOKUPS,
    catalog.load_metrics: catalog_sql.LOAD_METRICS,
    catalog.document_change_report: catalog_sql.CHANGED_SECTIONS,
    catalog.model_constraint_check: catalog_sql.UNVALIDATED_VIOLATIONS,
    catalog.entity_overview: catalog_sql.ENTITY_OVERVIEW,
    catalog.entity_types_report: catalog_sql.ENTITY_TYPES,
    catalog.entity_abilities_report: catalog_sql.ENTITY_ABILITIES,
    catalog.entity_stats_report: catalog_sql.ENTITY_STATS,
    catalog.top_entities_by_hp: catalog_sql.TOP_ENTITIES_BY_HP,
    catalog.count_by_generation: catalog_sql.GENERATION_COUNTS,
    catalog.type_frequency: catalog_sql.TYPE_FREQUENCY,
    catalog.distinct_moves_by_method: catalog_sql.MOVES_PER_METHOD,
    catalog.table_row_counts: catalog_sql.TABLE_ROW_COUNTS,
    catalog.top_entities_per_type: catalog_sql.STRONGEST_PER_TYPE,
    warehouse.raw_landing: warehouse_sql.RAW_INVENTORY,
    warehouse.warehouse_refresh: warehouse_sql.WAREHOUSE_ROW_COUNTS,
    warehouse.transaction_export_scan: warehouse_sql.SCANNED_TRANSACTIONS,
    warehouse.product_csv_scan: warehouse_sql.SCANNED_PRODUCTS,
    warehouse.stg_transactions: warehouse_sql.STAGED_TRANSACTIONS,
    warehouse.stg_products: warehouse_sql.STAGED_PRODUCTS,
    warehouse.stg_logs: warehouse_sql.STAGED_LOGS,
    warehouse.stg_partner_offers: warehouse_sql.STAGED_OFFERS,
    warehouse.log_sessions: warehouse_sql.EVENT_SESSION_IDS,
    warehouse.layer_reconciliation: warehouse_sql.RAW_ROW_OUTCOMES,
    warehouse.staging_reject_causes: warehouse_sql.REJECT_REASONS,
    warehouse.partner_schema_drift: warehouse_sql.PARTNER_FIELDS,
    warehouse.product_history: warehouse_sql.PRODUCT_VERSIONS,
    warehouse.sales_restatements: warehouse_sql.REVENUE_RESTATEMENTS,
    warehouse.fct_sales: warehouse_sql.SALES_FACT,
    warehouse.dim_products: warehouse_sql.PRODUCT_DIMENSION,
    warehouse.dim_users: warehouse_sql.USER_DIMENSION,
    warehouse.agg_navigation: warehouse_sql.DAILY_FUNNEL,
    warehouse.sales_by_period_category: warehouse_sql.SALES_BY_PERIOD,
    warehouse.product_performance: warehouse_sql.PRODUCT_PERFORMANCE,
    warehouse.conversion_funnel: warehouse_sql.CONVERSION_FUNNEL,
    warehouse.sales_at_list_price: warehouse_sql.SALES_AT_LIST_PRICE,
    warehouse.sales_traffic_attribution: warehouse_sql.REVENUE_BY_TRAFFIC_SOURCE,
    warehouse.partner_price_comparison: warehouse_sql.BEST_PARTNER_OFFERS,
    warehouse.category_paths: warehouse_sql.CATEGORY_PATHS,
    warehouse.category_tree_revenue: warehouse_sql.CATEGORY_TREE_REVENUE,
    warehouse.user_retention_cohorts: warehouse_sql.RETENTION_COHORTS,
    warehouse.visitor_identity: warehouse_sql.VISITOR_IDENTITIES,
    warehouse.page_purchase_chance: warehouse_sql.PAGE_PURCHASE_PROBABILITIES,
    streaming.stream_product_files: streaming_sql.PRODUCT_FILE_SUMMARY,
    streaming.stream_log_collector: streaming_sql.LANDED_LOGS,
    streaming.stream_daily_sales: sales_sql.SALES_GROUPS,
    streaming.stream_sales_fact_upsert: warehouse_sql.SALES_FACT,
    streaming.stream_hourly_traffic: streaming_sql.HOURLY_TRAFFIC,
    streaming.stream_sessions: streaming_sql.SESSIONS,
    streaming.stream_abandoned_carts: streaming_sql.ABANDONED_CARTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' comparisons concurrently, since one job cannot saturate the cores on small tables."""

    def compare(job):
        assert_matches_sql(
            job(spark, data_dir), connect_duckdb(data_dir), SQL_BY_JOB[job]
        )

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()

"""Test the sales report and its audits on a small dataset with known results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from math import ceil

import pytest

from siltworks.operators.quality import find_duplicate_keys
from siltworks.plans.sales import audit, duckdb_sql, prices, queries, report
from siltworks.plans.sales.incremental import DailySalesTable
from siltworks.plans.sales.ingest import ingest_csv
from siltworks.sources.csv_files import export_reports
from siltworks.sources.day_table import Batch
from siltworks.sources.tables import read_table
from tests.helpers import assert_rows, read_csv_records, create_df, collect_rows

FIRST = date(2025, 8, 1)
SECOND = date(2025, 8, 2)
THIRD = date(2025, 8, 3)

# Sample data: eight products, two with a defect, and twelve sales as (product, day, quantity, price).
PRODUCTS = [
    (1, "Laptop", "Electronics "),
    (2, "Headphones", "Electronics"),
    (3, "Office Chair", "Furniture"),
    (4, "Notebook", "Stationery"),
    (5, "Book", "Books"),
    (6, "T-Shirt", "Clothng"),
    (7, "Action Figure", "Toys"),
    (8, "Gift Card", "Electronics"),
]
SALES = [
    (1, FIRST, 1, 2500),
    (2, FIRST, 2, 200),
    (3, FIRST, 1, 450),
    (4, SECOND, 5, 10),
    (1, SECOND, 1, 2500),
    (2, SECOND, 1, 200),
    (4, SECOND, 10, 10),
    (3, SECOND, 1, 450),
    (5, THIRD, 3, 0),
    (6, THIRD, 2, 50),
    (7, THIRD, 0, 120),
    (8, THIRD, 1, 100),
]


def transactions(sales):
    rows = [
        (
            n,
            product,
            1,
            str(day),
            quantity,
            None if price is None else Decimal(price),
            THIRD,
        )
        for n, (product, day, quantity, price) in enumerate(sales, start=1)
    ]
    return create_df(rows, "shop_transactions")


@pytest.fixture
def products(spark):
    return create_df(PRODUCTS, "shop_products")


@pytest.mark.parametrize("through_csv", [False, True])
def test_report_on_sample_data(spark, products, tmp_path, through_csv):
    sales = transactions(SALES)
    if through_csv:
        export_reports(spark, {"sales": sales, "products": products}, str(tmp_path))
        counts = ingest_csv(
            spark,
            str(tmp_path / "sales"),
            str(tmp_path / "products"),
            str(tmp_path / "tables"),
        )
        assert_rows(counts, [("transactions", 12, 0), ("products", 8, 0)])
        sales = read_table(spark, str(tmp_path / "tables"), "shop_transactions")
        products = read_table(spark, str(tmp_path / "tables"), "shop_products")
    report.export_daily_sales(
        sales, audit.repair_products(products), str(tmp_path / "report")
    )
    exported_rows = [
        (name, date.fromisoformat(day), importance, *map(float, metrics))
        for name, day, importance, *metrics in read_csv_records(tmp_path / "report")
    ]
    assert exported_rows == [
        ("Headphones", FIRST, "High", 2, 400, 200),
        ("Laptop", FIRST, "High", 1, 2500, 2500),
        ("Office Chair", FIRST, "Low", 1, 450, 450),
        ("Headphones", SECOND, "High", 1, 200, 200),
        ("Laptop", SECOND, "High", 1, 2500, 2500),
        ("Notebook", SECOND, "Low", 15, 150, 10),
        ("Office Chair", SECOND, "Low", 1, 450, 450),
        ("Gift Card", THIRD, "High", 1, 100, 100),
        ("T-Shirt", THIRD, "Low", 2, 100, 50),
        ("Book", THIRD, "Medium", 3, 0, 0),
    ]


def test_report_comparison_on_sample_data(products, tmp_path):
    repaired = audit.repair_products(products)
    comparison = report.compare_reports(transactions(SALES), repaired, str(tmp_path))
    assert_rows(comparison.summary, [(12, 10, 8, 6, 9)])
    assert_rows(
        comparison.flags.groupBy("issue").count(),
        [("null_importance", 6), ("zero_value", 2), ("zero_quantity", 1)],
    )
    assert ["Action Figure", "2025-08-03", "", "0", "0.0", ""] in read_csv_records(
        tmp_path / "before"
    )
    assert [
        len(read_csv_records(tmp_path / name))
        for name in ("before", "after", "flags_before")
    ] == [12, 10, 9]
    duplicates = find_duplicate_keys(
        report.build_legacy_sales(transactions(SALES), repaired),
        ["product_name", "transaction_day"],
    )
    assert_rows(duplicates, [("Notebook", SECOND, 2)])


def test_source_audit_on_sample_data(products):
    assert_rows(
        audit.audit_sources(transactions(SALES), products),
        [
            ("products", 1, "padded", "Electronics"),
            ("products", 6, "misspelled", "Clothing"),
            ("transactions", 9, "zero_price", None),
            ("transactions", 11, "zero_quantity", None),
        ],
    )


def test_report_handles_edge_cases(spark):
    product_rows = [
        (1, "partly priced", "Toys"),
        (2, "unpriced", "Toys"),
        (3, "one name", "Toys"),
        (4, "one name", "Toys "),
        (5, "one name", "Furniture"),
        (6, "tabbed", "Toys\t"),
        (7, "twice", "Books"),
        (7, "twice", "Books"),
        (None, "no id", "Books"),
    ]
    amount_cases = [
        (1, FIRST, 2, 10),
        (1, FIRST, 3, 0),
        (1, FIRST, -1, 5),
        (1, FIRST, None, 5),
        (2, FIRST, 2, -5),
        (2, FIRST, 1, None),
    ]
    join_cases = [(product, FIRST, 1, 4) for product in (3, 4, 5, 6, 7, 98, 99, None)]
    date_cases = [(1, "04/08/2025", 1, 1), (1, "2025-08-01 23:30:00-03:00", 1, 1)]
    assert_rows(
        report.build_daily_sales(
            transactions(amount_cases + join_cases + date_cases),
            create_df(product_rows, "shop_products"),
        ),
        [
            ("partly priced", FIRST, "Low", 5, 20.0, 10.0),
            ("unpriced", FIRST, "Low", 3, 0.0, 0.0),
            ("one name", FIRST, "Low", 2, 8.0, 4.0),
            ("one name", FIRST, "Low", 1, 4.0, 4.0),
            ("tabbed", FIRST, None, 1, 4.0, 4.0),
            ("twice", FIRST, "Medium", 2, 8.0, 4.0),
            (None, FIRST, None, 3, 12.0, 4.0),
            ("partly priced", None, "Low", 1, 1.0, 1.0),
            ("partly priced", SECOND, "Low", 1, 1.0, 1.0),
        ],
    )


def test_largest_amounts_do_not_overflow(products):
    quantity, price = 2**31 - 1, 10**16 - 1
    sales = transactions([(5, FIRST, quantity, price)] * 2)
    row = ("Book", FIRST, "Medium", quantity, float(quantity * price), float(price))
    assert_rows(report.build_legacy_sales(sales, products), [row, row])
    assert_rows(
        report.build_daily_sales(sales, products),
        [(*row[:3], 2 * quantity, 2 * row[4], row[5])],
    )


def test_repair_is_idempotent_and_does_not_overwrite_output(spark, tmp_path):
    categories = [" Clothng ", "clothng", "Toys\t", "  ", None]
    raw_products = create_df(
        [(None, "x", category) for category in categories], "shop_products"
    )
    repaired = audit.store_repaired_products(raw_products, str(tmp_path / "repaired"))
    expected = [
        ("Clothing", True),
        ("clothng", False),
        ("Toys\t", False),
        ("", True),
        (None, False),
    ]
    assert_rows(repaired.select("category", "changed"), expected)
    assert audit.repair_products(repaired).filter("changed").isEmpty()
    with pytest.raises(FileExistsError):
        audit.store_repaired_products(repaired, str(tmp_path / "repaired"))


def test_outlier_thresholds_are_inclusive(spark):
    boundary_sales = [
        (1, FIRST, 1, price) for price in ("1", "1.01", "10", "10", "99.99", "100")
    ]
    small_sample_sales = [(2, FIRST, 1, price) for price in (1, 1, 1, 500)]
    outliers = prices.find_price_outliers(
        transactions(boundary_sales + small_sample_sales)
    )
    assert_rows(
        outliers.select("transaction_id", "median_price", "direction"),
        [(1, Decimal(10), "low"), (6, Decimal(10), "high")],
    )


def test_merge_is_idempotent_and_updates_only_affected_partitions(
    spark, products, tmp_path
):
    daily_sales = DailySalesTable(spark, str(tmp_path))
    late_sales = [(4, SECOND, 1, 20), (4, "unreadable", 2, 5)]
    daily_sales.merge(transactions(SALES), products, Batch("first"))
    versions_before = daily_sales.table.versions()
    count_before = daily_sales.table.records().count()
    for _ in range(2):
        daily_sales.merge(transactions(late_sales), products, Batch("late"))
    assert {
        day
        for day, version in daily_sales.table.versions().items()
        if version != versions_before.get(day)
    } == {SECOND, None}
    expected = collect_rows(
        report.build_daily_sales(transactions(SALES + late_sales), products)
    )
    assert_rows(daily_sales.report().select(*report.REPORT_COLUMNS), expected)
    assert daily_sales.table.records().count() == count_before + len(late_sales)

    assert DailySalesTable(spark, str(tmp_path)).table.compact() == []
    daily_sales.merge(transactions(late_sales), products, Batch("late"))
    assert_rows(daily_sales.report().select(*report.REPORT_COLUMNS), expected)
    assert daily_sales.table.records().count() == len(expected)


def test_buyer_estimates_are_within_five_percent(spark, data_dir, duck):
    exact = {
        (day, window): counts
        for day, window, *counts in duck.sql(duckdb_sql.EXACT_ACTIVE_BUYERS).fetchall()
    }
    estimates = collect_rows(queries.approx_active_buyers(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for day, window, sales, buyers in estimates:
        exact_sales, exact_buyers = exact[day, window]
        assert sales == exact_sales
        assert abs(buyers - exact_buyers) <= max(0.05 * exact_buyers, 2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, duck):
    prices_by_group = {
        (month, importance): sorted_prices
        for month, importance, sorted_prices in duck.sql(
            duckdb_sql.SORTED_MONTHLY_PRICES
        ).fetchall()
    }
    estimates = collect_rows(queries.approx_price_quantiles(spark, data_dir))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 3 * len(prices_by_group)
    )
    for month, importance, percentile, row_count, price in estimates:
        sorted_prices = prices_by_group[month, importance]
        assert row_count == len(sorted_prices) and price in sorted_prices
        assert bisect_left(sorted_prices, price) <= ceil(
            (percentile + 1) * row_count / 100
        )
        assert bisect_right(sorted_prices, price) >= (percentile - 1) * row_count // 100


def test_best_sellers_have_no_false_negatives_and_bounded_count_error(
    spark, data_dir, duck
):
    exact = {
        (month, product): counts
        for month, product, *counts in duck.sql(
            duckdb_sql.MONTHLY_PRODUCT_COUNTS
        ).fetchall()
    }
    estimates = {
        (month, product): counts
        for month, product, *counts in collect_rows(
            queries.approx_best_sellers(spark, data_dir)
        )
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        count, exact_total = exact[key]
        assert (
            total == exact_total
            and count >= 0.004 * total
            and abs(estimate - count) <= 0.001 * total
        )

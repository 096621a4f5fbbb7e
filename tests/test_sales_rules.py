"""Test the sales audits on small synthetic inputs with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest

from siltworks.plans.sales import queries
from tests.helpers import assert_rows, write_tables

DAY = {number: date(2024, 1, number) for number in range(1, 10)}


def make_sale(
    number, product=1, when="2024-01-01", quantity=1, price=1, user=1, arrived=1
):
    return (
        number,
        product,
        user,
        when,
        quantity,
        None if price is None else Decimal(price),
        DAY[arrived],
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, sales, products=()):
        return job(
            spark,
            write_tables(tmp_path, shop_transactions=sales, shop_products=products),
        )

    return run_job


def test_repair_moves_revenue_between_importance_classes(run):
    products = [
        (1, "shirt", "Clothng"),
        (2, "shirt", "Clothing "),
        (3, "novel", "books"),
        (4, "phone", " Electronics"),
    ]
    sales = [
        make_sale(1, 1, price=10),
        make_sale(2, 2, price=20),
        make_sale(3, 3, price=5),
        make_sale(4, 4, price=7),
    ]
    sales.append(make_sale(5, 1, "soon", quantity=2))
    assert_rows(
        run(queries.sales_repair_impact, sales, products),
        [
            (DAY[1], None, 2, 1, 15.0, 5.0),
            (DAY[1], "Low", 1, 1, 20.0, 30.0),
            (DAY[1], "High", 1, 1, 7.0, 7.0),
            (None, None, 1, 0, 2.0, 0.0),
            (None, "Low", 0, 1, 0.0, 2.0),
        ],
    )


def test_join_integrity_reports_revenue_impact_of_missing_and_duplicate_products(run):
    products = [
        (1, "once", None),
        *[(2, "thrice", None)] * 3,
        (None, "no id", None),
        *[(4, "unsold", None)] * 2,
    ]
    sales = [
        make_sale(1, 1),
        make_sale(2, 2, quantity=2, price=5),
        make_sale(3, 2, "soon", price=-1),
        make_sale(4, 3, price=None),
    ]
    sales += [
        make_sale(5, None, price=4),
        make_sale(6, None, price=3),
        make_sale(7, 4, quantity=0),
    ]
    expected = [(2, 3, 2, 10.0, 30.0), (3, 0, 1, 0.0, 0.0), (None, 0, 2, 7.0, 7.0)]
    assert_rows(run(queries.sales_join_integrity, sales, products), expected)


def test_date_health_lists_every_day_between_the_first_and_last_arrival(run):
    sales = [
        make_sale(1, when="2024-01-03", arrived=2),
        make_sale(2, when="2024-1-2", arrived=4, quantity=0),
        make_sale(3, when="2024-01-01", arrived=5),
        make_sale(4, when="2024-01-04T23:30-01:00", arrived=5, price=None),
        make_sale(5, when=None, arrived=5),
    ]
    expected = [(DAY[2], 1, 0, 0, -1, 0), (DAY[3], 0, 0, 0, None, 1)]
    expected += [(DAY[4], 1, 1, 0, None, 0), (DAY[5], 3, 1, 1, 4, 1)]
    assert_rows(run(queries.sales_date_health, sales), expected)


def test_duplicate_sales_require_identical_date_strings(run):
    sales = [
        make_sale(transaction_id, quantity=2, price=3) for transaction_id in (7, 2, 9)
    ]
    sales.append(make_sale(1, when="2024-01-01 00:00", quantity=2, price=3))
    edge_cases = [
        {"price": None},
        {"user": None},
        {"product": None},
        {"when": "soon"},
        {"quantity": 0},
    ]
    for i, overrides in enumerate(edge_cases):
        sales += [
            make_sale(10 + 2 * i, **overrides),
            make_sale(11 + 2 * i, **overrides),
        ]
    assert_rows(
        run(queries.sales_double_entries, sales),
        [(7, 2, 6.0), (9, 2, 6.0), (11, 10, 0.0)],
    )


def test_unpriced_sales_are_imputed_with_latest_price_as_of_sale_date(run):
    donors = [
        make_sale(1, 1, "2024-01-02 23:00", price=5),
        make_sale(2, 1, "2024-01-02 01:00", price=6),
    ]
    donors.append(make_sale(3, 1, "2024-01-04", price=9))
    ineligible_donors = [
        make_sale(4, 1, "2024-01-03", 0, 7),
        make_sale(5, 1, "soon", price=8),
        make_sale(6, None, price=8),
    ]
    unpriced = [
        make_sale(10, 1, "2024-01-02", 2, None),
        make_sale(11, 1, "2024-01-03", 3, -1),
        make_sale(12, 1, price=0),
    ]
    unpriced += [
        make_sale(13, 1, "soon", price=0),
        make_sale(14, None, price=0),
        make_sale(15, quantity=0, price=0),
    ]
    assert_rows(
        run(queries.unpriced_sales_estimate, donors + ineligible_donors + unpriced),
        [
            (10, 1, DAY[2], 2, 6, 12.0),
            (11, 1, DAY[3], 2, 6, 18.0),
            (12, 1, DAY[1], None, None, None),
            (13, 1, None, None, None, None),
            (14, None, DAY[1], None, None, None),
        ],
    )


def test_sale_has_one_line_per_matching_product_row(run):
    sales = [
        make_sale(1, quantity=2, price=3),
        make_sale(2, 9, "soon", price=-4),
        make_sale(3, quantity=-1),
        make_sale(4, quantity=None),
    ]
    assert_rows(
        run(queries.daily_sales_lines, sales, [(1, "a", " Books"), (1, "b", "\tToys")]),
        [
            (1, "a", "Books", DAY[1], "Medium", 2, 3, 6.0),
            (1, "b", "\tToys", DAY[1], None, 2, 3, 6.0),
            (2, None, None, None, None, 1, -4, 0.0),
        ],
    )


def test_lift_includes_single_product_baskets(run):
    baskets = {(1, 1): [1, 2, 2, 3], (1, 2): [2, 1, 3], (2, 1): [1, 2], (3, 1): [1]}
    baskets |= {(4, 1): [4, None], (None, 1): [1, 3]}
    purchases = [
        (product, str(DAY[day]), user)
        for (user, day), products in baskets.items()
        for product in products
    ]
    sales = [
        make_sale(i, product, sale_date, user=user, price=None)
        for i, (product, sale_date, user) in enumerate(purchases)
    ]
    sales += [
        make_sale(90, 3, user=2, quantity=0),
        make_sale(91, 1, "soon"),
        make_sale(92, 3, "soon"),
    ]
    assert_rows(
        run(queries.products_bought_together, sales), [(1, 2, 3, 3 * 5 / (4 * 3))]
    )

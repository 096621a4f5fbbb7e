"""Tests for warehouse models against hand-computed results, using small synthetic inputs with some malformed rows."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from siltworks.plans.warehouse import queries
from siltworks.plans.warehouse.scans import PRODUCT_HEADER
from tests.helpers import assert_rows, make_log_line, write_tables


def day(day_num: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_num)


def make_timestamp(day_num: int, minutes: float = 0) -> datetime:
    return datetime(2023, 12, 31) + timedelta(day_num, minutes=minutes)


def make_sale_export(txn_id, sale_day, sku="k", quantity=1, price=2, exported=None):
    fields = {
        "_id": {"$oid": txn_id},
        "transaction_date": {"$date": f"{make_timestamp(sale_day).isoformat()}Z"},
        "sku": sku,
    }
    return exported or sale_day, json.dumps(
        fields | {"quantity": quantity, "price": price}
    )


def make_navigation_logs(*events):
    """Convert (user, event, timestamp, fields) tuples to log lines with unique event IDs, ingested on day 1."""
    indexed_events = enumerate(events)
    return [
        (1, make_log_line(f"e{n:02d}", ts, user, event, **fields))
        for n, (user, event, ts, fields) in indexed_events
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on input payloads, each paired with its ingestion day number."""

    def run_job(job, exports=(), products=(), logs=(), offers=(), tree=()):
        data_dir = write_tables(
            tmp_path,
            transaction_exports=[
                (n, day(ingest_day), line)
                for n, (ingest_day, line) in enumerate(exports)
            ],
            product_files=[
                (n, "list.csv", day(ingest_day), line)
                for n, (ingest_day, line) in enumerate(products)
            ],
            nav_logs=[
                (
                    logs.index((ingest_day, line)),
                    make_timestamp(ingest_day, 1439.99),
                    line,
                )
                for ingest_day, line in logs
            ],
            partner_feeds=[
                (n, partner, day(ingest_day), body)
                for n, (ingest_day, partner, body) in enumerate(offers)
            ],
            category_tree=tree,
        )
        return job(spark, data_dir)

    return run_job


def test_raw_landing_counts_bytes_and_distinguishes_null_from_empty(run):
    result_df = run(
        queries.raw_landing,
        exports=[(1, "é"), (1, None), (1, ""), (2, None)],
        products=[(1, "a,b")],
        logs=[(3, "🎁"), (3, "🎁")],
        offers=[(4, "p", "{")],
    )
    expected = [
        ("transactions", day(1), 3, 1, 2),
        ("transactions", day(2), 1, 1, 0),
        ("products", day(1), 1, 0, 3),
    ]
    assert_rows(
        result_df, [*expected, ("logs", day(3), 2, 0, 8), ("api", day(4), 1, 0, 1)]
    )


MALFORMED_INPUTS = {
    "exports": [
        make_sale_export("a", 1),
        make_sale_export("a", 1, exported=2),
        make_sale_export("a", 1, None, "many", exported=3),
        (1, "{"),
    ],
    "products": [
        (1, PRODUCT_HEADER),
        (1, ""),
        (1, None),
        (1, "k,old,,,"),
        (1, "k,new,,,"),
        (1, " ,,,,"),
        (2, "short"),
    ],
    "logs": [
        *[(2, make_log_line("e", make_timestamp(1)))] * 2,
        (1, make_log_line("e", make_timestamp(1, 5))),
        (1, make_log_line("f", "soon")),
    ],
    "offers": [*[(1, "p", '{"sku": "k"}')] * 2, (1, "p", None)],
}


def test_reconciliation_classifies_each_raw_row_exactly_once(run):
    assert_rows(
        run(queries.layer_reconciliation, **MALFORMED_INPUTS),
        [
            ("transactions", day(1), 2, 0, 1, 1, 0),
            ("transactions", day(2), 1, 1, 0, 0, 0),
            ("transactions", day(3), 1, 0, 0, 1, 0),
            ("products", day(1), 6, 1, 1, 1, 3),
            ("products", day(2), 1, 0, 0, 1, 0),
            ("logs", day(1), 2, 0, 1, 1, 0),
            ("logs", day(2), 2, 1, 1, 0, 0),
            ("api", day(1), 3, 2, 0, 1, 0),
        ],
    )


def test_rejects_are_counted_by_missing_fields(run):
    assert_rows(
        run(queries.staging_reject_causes, **MALFORMED_INPUTS),
        [
            ("transactions", "sku,quantity", 1, day(3), day(3)),
            ("transactions", "transaction_id,sku,sold_at,quantity", 1, day(1), day(1)),
            ("products", "sku", 2, day(1), day(2)),
            ("logs", "ts", 1, day(1), day(1)),
            ("api", "sku", 1, day(1), day(1)),
        ],
    )


def test_product_category_path_omits_missing_levels(run):
    lines = [
        "a,Phone, electronics ,Mobile,9.50",
        "b,,Clothng,,",
        "c,,Garden,Tools,cheap",
        "d,,,Loose,",
        "e,,,,",
    ]
    assert_rows(
        run(queries.dim_products, products=[(1, line) for line in lines]),
        [
            (
                "a",
                "Phone",
                "High",
                "Electronics",
                "Mobile",
                "High > Electronics > Mobile",
                Decimal("9.50"),
            ),
            ("b", None, "Low", "Clothing", None, "Low > Clothing", None),
            ("c", None, None, "Garden", "Tools", "Garden > Tools", None),
            ("d", None, None, None, "Loose", "Loose", None),
            ("e", None, None, None, None, None, None),
        ],
    )


def test_user_dimension_aggregates_activity_per_user(run):
    logs = make_navigation_logs(
        ("u", "view", make_timestamp(2, -15), {"value": 100}),
        ("u", "purchase", make_timestamp(2, 15), {"value": 2.5}),
        ("u", "purchase", make_timestamp(2, 45.01), {}),
        ("U", "PURCHASE", make_timestamp(1), {"value": 9}),
        (None, "purchase", make_timestamp(1), {"value": 9}),
    )
    expected = [
        ("u", make_timestamp(2, -15), make_timestamp(2, 45.01), 3, 2, 2, 2, 2.5),
        ("U", make_timestamp(1), make_timestamp(1), 1, 1, 1, 0, 0.0),
    ]
    assert_rows(run(queries.dim_users, logs=[*logs, (5, logs[1][1])]), expected)


def test_sales_by_period_distinguishes_totals_from_null_category(run):
    exports = [
        make_sale_export("sunday", 28),
        make_sale_export("wednesday", 31, quantity=2),
        make_sale_export("thursday", 32, "unlisted", 4, None),
    ]
    sunday = ("Toys", 1, 1, 2.0)
    wednesday = ("Toys", 1, 2, 4.0)
    toys_total = ("Toys", 2, 3, 6.0)
    uncategorized = (None, 1, 4, 0.0)
    periods = {
        ("day", day(28)): ([sunday], (1, 1, 2.0)),
        ("day", day(31)): ([wednesday], (1, 2, 4.0)),
        ("day", day(32)): ([uncategorized], (1, 4, 0.0)),
        ("week", day(22)): ([sunday], (1, 1, 2.0)),
        ("week", day(29)): ([wednesday, uncategorized], (2, 6, 4.0)),
        ("month", day(1)): ([toys_total], (2, 3, 6.0)),
        ("month", day(32)): ([uncategorized], (1, 4, 0.0)),
        ("all", None): ([toys_total, uncategorized], (3, 7, 6.0)),
    }
    expected = [
        (*period, False, *row) for period, (rows, _) in periods.items() for row in rows
    ]
    expected += [
        (*period, True, None, *total) for period, (_, total) in periods.items()
    ]
    exports.append(make_sale_export("cancelled", 5, quantity=0))
    assert_rows(
        run(queries.sales_by_period_category, exports, products=[(1, "k,,Toys,,")]),
        expected,
    )


def test_funnel_counts_users_once_per_day_and_enforces_step_order(run):
    steps = [
        ("u", "view", make_timestamp(1)),
        ("u", "view", make_timestamp(1, 1)),
        ("u", "cart", make_timestamp(1, 2)),
        ("u", "view", make_timestamp(2)),
    ]
    steps += [
        ("u", "checkout", make_timestamp(2, 1)),
        ("v", "view", make_timestamp(1)),
        ("v", "cart", make_timestamp(1)),
        ("w", "view", make_timestamp(1)),
    ]
    steps += [
        ("w", "purchase", make_timestamp(1, 1)),
        (None, "view", make_timestamp(1)),
    ]
    assert_rows(
        run(
            queries.conversion_funnel,
            logs=make_navigation_logs(*((*step, {}) for step in steps)),
        ),
        [
            (1, "view", 4, None, 1.0),
            (2, "cart", 1, 0.25, 0.25),
            (3, "checkout", 0, 0.0, 0.0),
            (4, "purchase", 0, None, 0.0),
        ],
    )


def test_sales_join_list_price_as_of_sale_date(run):
    exports = [
        make_sale_export("early", 1),
        make_sale_export("first", 2, quantity=3, price=8),
        make_sale_export("above", 3, price=11),
    ]
    exports.append(make_sale_export("free", 3, price=0))
    exports += [make_sale_export("unpriced", 4), make_sale_export("unlisted", 3, "x")]
    assert_rows(
        run(
            queries.sales_at_list_price,
            exports,
            [(2, "k,,,,99"), (2, "k,,,,10"), (3, "k,,,,10"), (4, "k,,,,")],
        ),
        [
            ("early", "k", day(1), 2, None, None, None),
            ("first", "k", day(2), 8, day(2), 10, 6.0),
            ("above", "k", day(3), 11, day(2), 10, -1.0),
            ("free", "k", day(3), 0, day(2), 10, None),
            ("unpriced", "k", day(4), 2, day(4), None, None),
            ("unlisted", "x", day(3), 2, None, None, None),
        ],
    )


def test_price_comparison_uses_only_latest_offer_per_partner(run):
    offers = [
        (2, "a", "k", 5, 1),
        (1, "a", "k", 1, 1),
        (1, "B", "k", 5, 1),
        (1, "c", "k", 2, 1),
        (1, "c", "k", 2, 0),
    ]
    offers += [
        (1, "a", "free", 3, 1),
        (1, "a", "foreign", 4, 1),
        (1, "B", "foreign", 0, 1),
    ]
    feeds = [
        (ingest_day, partner, json.dumps(dict(zip(("sku", "price", "stock"), offer))))
        for ingest_day, partner, *offer in offers
    ]
    assert_rows(
        run(
            queries.partner_price_comparison,
            [],
            [(1, "k,,,,10"), (1, "free,,,,0"), (1, "own,,,,1")],
            offers=feeds,
        ),
        [
            ("k", True, 10, 2, 5, "B", 0.5),
            ("free", True, 0, 1, 3, "a", None),
            ("foreign", False, None, 1, 4, "a", None),
            ("own", True, 1, 0, None, None, None),
        ],
    )


def test_category_revenue_rollup_does_not_double_count_cycles(run):
    tree = [("top", None), ("mid", "top"), ("leaf", "mid")]
    tree += [("x", "y"), ("y", "x"), ("self", "self"), ("orphan", "gone")]
    products = [
        (1, f"{sku},,top,{subcategory},")
        for sku, subcategory in zip("abcdef", ["leaf", "mid", "x", "self", "gone", ""])
    ]
    exports = [
        make_sale_export("1", 1, "a", 2),
        make_sale_export("2", 1, "a", 1, None),
        *(make_sale_export(sku, 1, sku) for sku in "cef"),
    ]
    assert_rows(
        run(queries.category_tree_revenue, exports, products, tree=tree),
        [
            ("top", 2, 3, 4.0),
            ("mid", 2, 3, 4.0),
            ("leaf", 1, 3, 4.0),
            ("x", 1, 1, 2.0),
            ("y", 1, 1, 2.0),
        ]
        + [("self", 1, 0, 0.0), ("orphan", 0, 0, 0.0)],
    )


def test_cohort_weeks_start_on_monday_at_midnight(run):
    visits = [
        ("a", make_timestamp(8, -0.01)),
        ("a", make_timestamp(8)),
        ("a", make_timestamp(9)),
        ("b", make_timestamp(22)),
        ("b", make_timestamp(1)),
        ("c", make_timestamp(8)),
        (None, make_timestamp(15)),
    ]
    assert_rows(
        run(
            queries.user_retention_cohorts,
            logs=make_navigation_logs(*((user, "view", ts, {}) for user, ts in visits)),
        ),
        [
            (day(1), 0, 2, 2, 1.0),
            (day(1), 1, 1, 2, 0.5),
            (day(1), 3, 1, 2, 0.5),
            (day(8), 0, 1, 1, 1.0),
        ],
    )


def test_visitors_are_connected_components_of_users_and_devices(run):
    edges = [
        ("a", "z"),
        ("b", "z"),
        ("b", "Y"),
        ("b", "Y"),
        ("c", "Y"),
        ("z", None),
        (None, "a"),
        (None, None),
    ]
    component = [
        ("user", "a"),
        ("user", "b"),
        ("user", "c"),
        ("device", "z"),
        ("device", "Y"),
    ]
    assert_rows(
        run(
            queries.visitor_identity,
            logs=make_navigation_logs(
                *(
                    (user, "view", make_timestamp(1), {"device_id": device})
                    for user, device in edges
                )
            ),
        ),
        [
            *((*node, "device:Y", 3, 2) for node in component),
            ("user", "z", "user:z", 1, 0),
            ("device", "a", "device:a", 0, 1),
        ],
    )


def test_page_purchase_probability_uses_ten_step_horizon(run):
    pages_by_user = {
        "far": [*(f"p{n}" for n in range(11, 0, -1)), "done"],
        "loop": ["a", "a", None, "done"],
        "left": ["a"],
    }
    events = [
        (
            user,
            "purchase" if page == "done" else "view",
            make_timestamp(1, minute),
            {"page": page},
        )
        for user, pages in pages_by_user.items()
        for minute, page in enumerate(pages)
    ]
    events.append(("left", "purchase", make_timestamp(1, 30.01), {"page": "done"}))
    expected = [(f"p{steps}", 1, float(steps <= 10)) for steps in range(1, 12)] + [
        ("a", 3, (1 - 3**-10) / 2)
    ]
    assert_rows(
        run(queries.page_purchase_chance, logs=make_navigation_logs(*events)), expected
    )


def test_restatements_compare_latest_daily_version_with_previous_version(run):
    exports = [
        make_sale_export("a", 1, quantity=9),
        make_sale_export("a", 1),
        make_sale_export("b", 1, price=5),
        make_sale_export("c", 1, price=None),
    ]
    exports += [
        make_sale_export("a", 1, "other sku", exported=2),
        make_sale_export("a", 2, exported=3),
        make_sale_export("b", 1, quantity=0, exported=3),
    ]
    exports += [
        make_sale_export("c", 1, quantity=2, price=None, exported=3),
        make_sale_export("b", 1, quantity=-1, exported=4),
    ]
    exports += [
        make_sale_export("b", 1, price=7, exported=5),
        make_sale_export("a", 2, quantity="many", exported=5),
    ]
    assert_rows(
        run(queries.sales_restatements, exports),
        [
            (day(1), day(1), 3, 0, 0, 7, 7),
            (day(1), day(3), 0, 2, 1, -7, 0),
            (day(2), day(3), 1, 0, 0, 2, 2),
            (day(1), day(5), 1, 0, 0, 7, 7),
        ],
    )

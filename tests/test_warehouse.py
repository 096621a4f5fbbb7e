"""Tests for warehouse parsing, staging and persisted layers, using synthetic and often malformed payloads."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from siltworks.plans.warehouse import (
    commerce,
    duckdb_sql,
    marts,
    monitoring,
    refresh,
    scans,
)
from siltworks.plans.warehouse.merge import TransactionTable
from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.reprocess import DailyEventCounts
from siltworks.plans.warehouse.staging import (
    LOGS,
    OFFERS,
    PRODUCTS,
    SOURCES,
    TRANSACTIONS,
    with_session_ids,
)
from siltworks.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_executed_plan,
    make_export_line,
    get_file_mtimes,
    create_df,
    collect_rows,
    make_log_line,
)

DAYS = [date(2024, 1, day) for day in range(1, 8)]
NOON = datetime(2024, 1, 1, 12)


def exports(*lines_by_day):
    return create_df(
        [(n, day, line) for n, (day, line) in enumerate(lines_by_day)],
        "transaction_exports",
    )


def create_product_files_df(*lines_by_day):
    return create_df(
        [(n, "file.csv", day, line) for n, (day, line) in enumerate(lines_by_day)],
        "product_files",
    )


def create_partner_feeds_df(bodies):
    return create_df(
        [(n, "partner", DAYS[0], body) for n, body in enumerate(bodies)],
        "partner_feeds",
    )


def test_transaction_numbers_are_parsed_from_their_literal_text(spark):
    expected = {
        "2": (2, Decimal(2)),
        '"-2"': (-2, Decimal(-2)),
        "2.0": (None, Decimal(2)),
        "100.00": (None, Decimal(100)),
        "0.05": (None, Decimal("0.05")),
        "3000000000": (None, Decimal(3_000_000_000)),
        '{"$numberInt": "2"}': (2, None),
        '{"$numberDecimal": "2.5"}': (None, Decimal("2.5")),
        **dict.fromkeys(
            [
                "2.500",
                "25e-1",
                "2E0",
                '{"$numberInt": 2}',
                '" 2"',
                "true",
                "[2]",
                "null",
            ],
            (None, None),
        ),
    }
    lines = {
        f'{{"sku": "k", "quantity": {value}, "price" : {value}}}': parsed
        for value, parsed in expected.items()
    }
    parsed_df = scans.scan_transactions(exports(*((DAYS[0], line) for line in lines)))
    assert_rows(
        parsed_df.select("line", "sku", "quantity", "price"),
        [(line, "k", *parsed) for line, parsed in lines.items()],
    )


def test_transaction_timestamps_are_parsed_from_iso_strings_or_wrapped_epoch_millis(
    spark,
):
    expected = {
        '"2024-01-01T09:00:00.000-03:00"': NOON,
        '{"$numberLong": "-1"}': datetime(1969, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(
            [
                '"2024-01-01"',
                "5",
                '"5"',
                '{"$numberLong": 5}',
                '{"$numberLong": "9223372036854775807"}',
            ]
        ),
    }
    lines = {
        f'{{"transaction_date": {{"$date": {value}}}}}': ts
        for value, ts in expected.items()
    }
    assert_rows(
        scans.scan_transactions(exports(*((DAYS[0], line) for line in lines))).select(
            "line", "sold_at"
        ),
        lines.items(),
    )


def test_product_lines_require_exactly_five_fields(spark):
    corrupt_row = (True, None, None, None, None, None)
    expected = {
        ' k ,"a, ""b""",\tToys ,"",-1.5': (
            False,
            " k ",
            'a, "b"',
            "\tToys ",
            None,
            Decimal("-1.5"),
        ),
        '#k,back\\,"""",é," 1"': (False, "#k", "back\\", '"', "é", None),
        '"k","\\","a\\""b"," ","2"': (False, "k", "\\", 'a\\"b', " ", Decimal(2)),
        ",,,,": (False, None, None, None, None, None),
        **dict.fromkeys(
            [" ", "k,n,c,s", "k,n,c,s,1,", "k,n,c,s,1,x", 'k,"n,c",s,1'], corrupt_row
        ),
    }
    lines_df = create_product_files_df(
        *((DAYS[0], line) for line in [*expected, None, "", scans.PRODUCT_HEADER])
    )
    parsed_df = scans.scan_products(lines_df.filter(scans.is_product_record()))
    assert_rows(
        parsed_df.select("line", "corrupt", *scans.PRODUCT_FIELDS),
        [(line, *parsed) for line, parsed in expected.items()],
    )


def test_reads_transaction_exports_and_product_lists_from_files(spark, tmp_path):
    for day in DAYS[:2]:
        (tmp_path / "exports" / str(day)).mkdir(parents=True)
        (tmp_path / "exports" / str(day) / "sales.jsonl").write_text(
            make_export_line(f"t{day.day}", NOON) + "\n{"
        )
    single_day_df = scans.read_transaction_exports(
        spark, str(tmp_path / "exports"), DAYS[1]
    )
    expected = [(DAYS[1], False, "t2"), (DAYS[1], True, None)]
    assert_rows(
        single_day_df.select("ingest_date", "corrupt", "transaction_id"), expected
    )

    (tmp_path / "list.csv").write_text(
        f"{scans.PRODUCT_HEADER}\r\nk, é ,,,1\r\n", encoding="utf-8-sig", newline=""
    )
    products_df = scans.read_product_files(spark, str(tmp_path / "list.csv"))
    assert_rows(
        products_df.select("file_name", "product_name", "list_price"),
        [("list.csv", " é ", Decimal(1))],
    )


def test_offers_use_first_non_null_json_path_even_if_value_is_invalid(spark):
    offers = {
        '{"sku": null, "item": {"code": "a", "price": "1.5"}, "priceCents": 7, "qty": "3"}': (
            "a",
            Decimal("1.5"),
            3,
            None,
        ),
        '{"productCode": "b", "price": null, "priceCents": "-7", "leadDays": 2}': (
            "b",
            Decimal("-0.07"),
            0,
            2,
        ),
        '{"sku": "c", "price": "ask", "priceCents": 7, "stock": 1.0, "qty": 3}': (
            "c",
            None,
            None,
            None,
        ),
        '{"sku": "d", "priceCents": 999999999999999999}': (
            "d",
            Decimal("9999999999999999.99"),
            0,
            None,
        ),
        '{"sku": "e", "priceCents": 1000000000000000000}': ("e", None, 0, None),
    }
    rejected = [
        '{"sku": "", "productCode": "f"}',
        '{"sku": 5, "productCode": "g"}',
        "{}",
        "[]",
        None,
    ]
    assert_rows(
        OFFERS.stage(
            create_partner_feeds_df([*offers, *rejected]),
            ["sku", "price", "stock", "lead_days"],
        ),
        offers.values(),
    )


def test_rejected_lines_are_quarantined_unchanged_and_do_not_replace_valid_rows(
    spark, tmp_path
):
    lines = [
        " k , name ,tOYS, ,1",
        "k,cut off",
        " ,no sku,Toys,s,1",
        scans.PRODUCT_HEADER,
        "",
        "K,,Clothng,,",
    ]
    staged_df = PRODUCTS.stage_with_rejects(
        create_product_files_df(*zip(DAYS, lines)), str(tmp_path)
    )
    assert_rows(
        staged_df.select("sku", "product_name", "category", "subcategory"),
        [("k", "name", "Toys", None), ("K", None, "Clothing", None)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        [(n, "file.csv", DAYS[n], lines[n]) for n in (1, 2)],
    )


def test_product_history_has_one_version_per_change(spark):
    prices = [(0, "9"), (0, ""), (1, ""), (2, "5"), (3, "5.00"), (5, "")]
    history_df = marts.build_product_history(
        PRODUCTS.usable(
            create_product_files_df(
                *((DAYS[day], f"k,,,,{price}") for day, price in prices)
            )
        )
    )
    expected = [
        (DAYS[0], DAYS[2], None),
        (DAYS[2], DAYS[5], Decimal(5)),
        (DAYS[5], None, None),
    ]
    assert_rows(history_df.select("valid_from", "valid_to", "list_price"), expected)


def test_attribution_window_bounds_are_inclusive(spark):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    touchpoints = [
        ("a", NOON - week),
        ("b", NOON - week - microsecond),
        ("c", NOON),
        ("c", NOON),
        ("d", NOON + microsecond),
        (None, NOON),
    ]
    events_df = create_df(
        [(user, ts, f"e{n}", f"s{n}") for n, (user, ts) in enumerate(touchpoints)],
        "user_id string, ts timestamp, event_id string, source string",
    )
    sales_df = TRANSACTIONS.stage(
        exports(
            *(
                (DAYS[0], make_export_line(f"t{user}", NOON, user=user))
                for user in [*"abcd", None]
            )
        )
    )
    attributed_df = commerce.attribute_sales_to_traffic(
        marts.get_dated_sales(sales_df), events_df
    )
    assert_rows(
        attributed_df.select("source", "transactions"),
        [("s0", 1), ("s3", 1), (None, 3)],
    )


def test_schema_drift_traverses_nested_objects_and_counts_each_record_once(spark):
    bodies = [
        '{"a.b": 1, "a": {"b": 2.5, "": {"C": {"d": null}}}, "list": [{"x": 1}]}',
        '{"a": "1", "e": {}}',
        "[]",
    ]
    types_by_path = {
        "a.b": "number",
        "a": "object",
        "a.": "object",
        "a..C": "object",
        "a..C.d": "null",
        "list": "array",
        "e": "object",
    }
    drift_df = monitoring.profile_schema_drift(create_partner_feeds_df(bodies))
    assert_rows(
        drift_df.select("path", "json_type", "records"),
        [("a", "string", 1), *((*entry, 1) for entry in types_by_path.items())],
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    corrected_ts = NOON + timedelta(days=3)
    exports_df = exports(
        (DAYS[0], make_export_line("moved", NOON)),
        (DAYS[0], make_export_line("kept", NOON)),
        (DAYS[1], make_export_line("moved", corrected_ts, quantity=2)),
        (DAYS[1], make_export_line("kept", NOON, quantity="many")),
    )
    for scenario, days in {
        "in order": [0, 1],
        "backwards and twice": [1, 0, 0],
    }.items():
        table = TransactionTable(spark, str(tmp_path / scenario))
        for day in days:
            table.merge(
                exports_df.filter(col("ingest_date") == DAYS[day]), f"day-{day}"
            )
        result_df = table.read().select(
            "transaction_id", "sold_at", "quantity", "first_arrival"
        )
        assert_rows(
            result_df, [("moved", corrected_ts, 2, DAYS[0]), ("kept", NOON, 1, DAYS[0])]
        )
        assert_rows(spark.read.parquet(table.rejects).select("line_id"), [(3,)])
        assert table.compact() == []
        assert_rows(table.versions.records(), collect_rows(table.read()))


def test_ingestion_and_reprocessing_modify_only_target_partitions(spark, tmp_path):
    def create_logs_df(*events):
        rows = [
            (
                line_id,
                NOON + timedelta(arrival_day),
                make_log_line(event_id, NOON + timedelta(event_day)),
            )
            for line_id, event_id, event_day, arrival_day in events
        ]
        return create_df(rows, "nav_logs")

    raw_layer = RawLayer(spark, str(tmp_path / "raw"))
    raw_layer.land(
        LOGS,
        create_logs_df(
            (5, "a", 0, 0), (6, "b", 1, 1), (7, "c", 2, 2), (9, "dropped", 2, 4)
        ),
    )
    counts = DailyEventCounts(raw_layer, str(tmp_path / "counts"))
    counts.build(last_arrival=DAYS[2])
    original_mtimes = get_file_mtimes(tmp_path / "raw/logs/ingest_date=2024-01-01")
    raw_layer.land(LOGS, create_logs_df((1, "b", 2, 4), (8, "late", 0, 4)))
    assert (
        get_file_mtimes(tmp_path / "raw/logs/ingest_date=2024-01-01") == original_mtimes
    )
    assert_rows(
        raw_layer.read(LOGS, DAYS[2], DAYS[4]).select("line_id"), [(7,), (1,), (8,)]
    )
    for _ in range(2):
        counts.reprocess(DAYS[1], DAYS[2])
        assert_rows(
            counts.table.read(),
            [(DAYS[0], "view", 1, False), (DAYS[2], "view", 2, True)],
        )


def test_failed_refresh_resumes_without_rebuilding_completed_tables(
    spark, tables_root, tmp_path, monkeypatch
):
    data_dir = str(tables_root / "sf0.001")
    inputs = {
        name: read_table(spark, data_dir, source.input_table)
        for name, source in SOURCES.items()
    }
    warehouse = refresh.Warehouse(spark, str(tmp_path))

    def raise_error(_events_df):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "with_session_ids", raise_error)
        warehouse.refresh(inputs)
    statuses = [
        json.loads(path.read_text())["status"]
        for path in (tmp_path / "_runs/run-1/staging").glob("stg_*.json")
    ]
    assert sorted(statuses) == ["done", "done", "done", "failed"]
    original_mtimes = get_file_mtimes(tmp_path / "raw") | get_file_mtimes(
        tmp_path / "staging"
    )

    counts_df = warehouse.refresh(inputs)
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_rows(
        warehouse.refresh({}),
        collect_rows(counts_df.withColumn("refreshed", lit(False))),
    )
    duckdb_conn = connect_duckdb(data_dir)
    for table, sql in {
        "staging/stg_logs": f"SELECT * EXCLUDE (opens, session_no, session_start) FROM ({duckdb_sql.SESSION_EVENTS})",
        "analytics/dim_users": duckdb_sql.USER_DIMENSION,
        "dashboard/sales_by_period_category": duckdb_sql.SALES_BY_PERIOD,
        "dashboard/product_performance": duckdb_sql.PRODUCT_PERFORMANCE,
        "dashboard/conversion_funnel": duckdb_sql.CONVERSION_FUNNEL,
    }.items():
        assert_matches_sql(warehouse.read(table), duckdb_conn, sql)


def test_resumed_refresh_ingests_new_input(spark, tmp_path, monkeypatch):
    lines = [(DAYS[n], make_export_line(f"t{n}", NOON)) for n in range(2)]
    warehouse = refresh.Warehouse(spark, str(tmp_path))
    empty_inputs = {
        name: create_df([], source.schema) for name, source in SOURCES.items()
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "with_session_ids", None)
        warehouse.refresh(empty_inputs | {"transactions": exports(lines[0])})
    original_mtimes = get_file_mtimes(tmp_path / "staging/stg_products")
    warehouse.refresh({"transactions": exports(lines[1])})
    assert_rows(
        warehouse.read("analytics/fct_sales").select("transaction_id"),
        [("t0",), ("t1",)],
    )
    assert get_file_mtimes(tmp_path / "staging/stg_products") == original_mtimes


def test_product_line_with_thousands_of_fields_is_flagged_corrupt(spark):
    commas = "," * 30_000
    parsed_df = scans.scan_products(
        create_product_files_df((DAYS[0], commas), (DAYS[0], f'k,"{commas}",,,1'))
    )
    assert_rows(
        parsed_df.select("corrupt", "product_name"), [(True, None), (False, commas)]
    )


def test_json_exceeding_parser_limits_is_quarantined_unchanged(spark, tmp_path):
    oversized_values = [
        "[" * 1001 + "]" * 1001,
        "9" * 1100,
        '"' + "x" * 21_000_000 + '"',
    ]
    bodies = [
        f'{{"sku": "k", "unused": {value}}}' for value in ["1", *oversized_values]
    ]
    assert (
        OFFERS.stage_with_rejects(
            create_partner_feeds_df(bodies), str(tmp_path)
        ).count()
        == 1
    )
    assert_rows(spark.read.parquet(str(tmp_path)).select("body"), zip(bodies[1:]))


def test_staging_prunes_columns_and_sessionization_scans_once(
    spark, tables_root, at_scale
):
    events_df = LOGS.stage(
        read_table(spark, str(tables_root / "sf0.001"), "nav_logs"),
        ["event_id", "user_id", "ts"],
    )
    plan = get_executed_plan(with_session_ids(events_df))
    assert (
        "device_id" not in plan and "props" not in plan and plan.count("FileScan") == 1
    )


def test_schema_drift_profiles_deeply_nested_json_in_few_passes(spark, monkeypatch):
    pin_calls, original_pin = [], monitoring.pin
    monkeypatch.setattr(
        monitoring, "pin", lambda df: pin_calls.append(df) or original_pin(df)
    )
    drift_df = monitoring.profile_schema_drift(
        create_partner_feeds_df(['{"a": ' * 60 + "1" + "}" * 60])
    )
    expected = [
        (".".join("a" * depth), "number" if depth == 60 else "object")
        for depth in range(1, 61)
    ]
    assert_rows(drift_df.select("path", "json_type"), expected)
    assert len(pin_calls) == 3

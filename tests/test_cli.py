"""End-to-end CLI tests that read and write files on disk. All payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from siltworks.cli import build_parser, main, get_builtin_jobs
from siltworks.plans.catalog.duckdb_sql import CRAWL_OUTCOMES, TOP_ENTITIES_BY_HP
from siltworks.plans.sales.incremental import DailySalesTable
from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.refresh import Warehouse
from siltworks.plans.warehouse.reprocess import DailyEventCounts
from siltworks.plans.warehouse.scans import PRODUCT_HEADER
from siltworks.streaming.navigation import SessionStream
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    read_csv_records,
    make_export_line,
    make_log_line,
    write_tables,
)

NOON = datetime(2024, 1, 5, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path in the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_files(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def test_builtin_jobs_are_documented():
    assert all(job.__doc__ for job in get_builtin_jobs().values())
    assert "sales-report" in build_parser().format_help()


def test_sales_report_from_csv_files(run, tmp_path):
    sales_csv = "transaction_id,product_id,transaction_date,quantity,price\n1,1,2024-01-05,2,1.50\n2,2,soon,1,\n"
    write_files(
        tmp_path,
        {
            "sales.csv": sales_csv,
            "products.csv": 'product_id,product_name,category\n1," a, b",Toys \n',
        },
    )
    run(
        "sales-report --format csv --transactions @sales.csv --products @products.csv --output @report"
    )
    assert read_csv_records(tmp_path / "report") == [
        ["", "", "", "1", "0.0", "0.0"],
        [" a, b", "2024-01-05", "Low", "2", "3.0", "1.5"],
    ]


def test_catalog_reports_after_crawl(run, tables_root, tmp_path, capsys):
    recordings = tables_root / "sf0.001"
    run(f"crawl-catalog --recordings {recordings} --model @model --work @work")
    run("catalog-reports --model @model --output @reports")
    outcomes = (
        connect_duckdb(str(recordings))
        .sql(f"SELECT entity_id, outcome FROM ({CRAWL_OUTCOMES})")
        .fetchall()
    )
    loaded_ids = sorted(
        entity_id for entity_id, outcome in outcomes if outcome == "loaded"
    )
    assert [
        int(record[0])
        for record in read_csv_records(tmp_path / "reports/entity_overview")
    ] == loaded_ids
    assert (
        f"Processed {sum(outcome in ('loaded', 'skipped') for _, outcome in outcomes)} "
        in capsys.readouterr().out
    )


def test_warehouse_from_text_files(spark, run, tmp_path):
    files = {
        "transactions/2024-01-06/export.jsonl": make_export_line("t", NOON, quantity=3),
        "products/products_2024-01-01.csv": f"{PRODUCT_HEADER}\nk,ball,toys,,2",
        "logs/2024-01-05/web.log": make_log_line("e", NOON),
        "api/2024-01-05/acme.jsonl": '{"sku": "k", "price": 1}',
    }
    write_files(tmp_path / "sources", files)
    run("refresh --format text --sources @sources --warehouse @warehouse")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert_rows(
        warehouse.read("dashboard/product_performance"),
        [("k", "ball", "Toys", 3, 6.0, 1.0, 1)],
    )
    assert_rows(
        warehouse.read("staging/stg_partner_offers").select("partner", "ingest_date"),
        [("acme", NOON.date())],
    )
    run("reprocess --raw @warehouse/raw --output @counts --days 2024-01-01 2024-01-31")
    counts = DailyEventCounts(
        RawLayer(spark, str(tmp_path / "warehouse/raw")), str(tmp_path / "counts")
    )
    assert_rows(counts.table.read(), [(date(2024, 1, 5), "view", 1, True)])


def test_streams_sessions_from_watched_log_directory(spark, run, tmp_path):
    write_files(
        tmp_path / "drop", {"web.log": "\n".join([make_log_line("e", NOON)] * 2)}
    )
    run("number-files --watch @drop --output @records --checkpoint @numbered")
    run(
        "follow-logs sessions --watch @records --output @sessions --checkpoint @followed"
    )
    assert_rows(
        SessionStream(spark, str(tmp_path / "sessions")).table.read(),
        [("u", NOON, NOON, 1, 0)],
    )


def test_batch_merge_and_streaming_produce_same_sales_report(spark, run, tmp_path):
    for name in ("sales", "products"):
        (tmp_path / name).mkdir()
    write_tables(
        tmp_path / "sales",
        shop_transactions=[(1, 1, 1, "2024-01-05", 2, Decimal(3), NOON.date())],
    )
    write_tables(tmp_path / "products", shop_products=[(1, "ball", " Tois")])
    run("repair-products --products @products --output @repaired --correct Tois=Toys")
    run(
        "merge-sales --transactions @sales --products @repaired --output @merged --batch first"
    )
    run(
        "follow-sales --watch @sales --products @repaired --output @followed --checkpoint @progress"
    )
    for name in ("merged", "followed"):
        report_df = DailySalesTable(spark, str(tmp_path / name)).report()
        assert_rows(
            report_df.select("category_importance", "total_value"), [("Low", 6.0)]
        )

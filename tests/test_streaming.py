"""Tests for streaming jobs with late, duplicate and out-of-order input, and a crash between write and commit."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.scans import PRODUCT_HEADER
from siltworks.plans.warehouse.staging import PRODUCTS
from siltworks.sources.tables import SCHEMAS
from siltworks.streaming.landing import (
    LineNumberer,
    RawCollector,
    summarize_product_files,
    read_text_stream,
)
from siltworks.streaming.navigation import AbandonedCarts, HourlyTraffic, SessionStream
from siltworks.streaming.running import backfill, start, watch
from siltworks.streaming.sales import DailySalesStream, SalesFactStream
from tests.helpers import (
    assert_rows,
    make_export_line,
    create_df,
    make_log_line,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_timestamp(minutes: float) -> datetime:
    """Return the timestamp at the given offset in minutes from Tuesday 00:00."""
    return datetime(2024, 1, 2) + timedelta(minutes=minutes)


def make_log_rows(*lines) -> list[tuple]:
    return [(0, make_timestamp(0), line) for line in lines]


@pytest.fixture
def deliver(spark, settings, tmp_path, monkeypatch):
    """Run a job on micro-batches. The last batch is written, fails before the checkpoint commit, and is replayed."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def run_batches(job, table: str, *batches):
        original_apply = job.apply

        def apply_and_crash(batch_df, batch):
            original_apply(batch_df, batch)
            raise OSError("stopped")

        def run_query():
            stream_df = watch(spark, str(tmp_path / "inbox"), SCHEMAS[table])
            start(job, stream_df, str(tmp_path / "checkpoint")).awaitTermination()

        for batch_number, rows in enumerate(batches, start=1):
            (tmp_path / "inbox" / str(batch_number)).mkdir(parents=True)
            write_tables(tmp_path / "inbox" / str(batch_number), **{table: rows})
            if batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(job, "apply", apply_and_crash)
                    run_query()
            run_query()

    return run_batches


def test_daily_sales_count_replayed_batch_once(spark, deliver, tmp_path):
    job = DailySalesStream(
        create_df([(1, "ball", " Toys")], "shop_products"), str(tmp_path / "sales")
    )
    sales = [
        (n, 1, None, text, 2, Decimal(3), TUESDAY)
        for n, text in enumerate(["2024-01-01", "2024-01-01", "soon"])
    ]
    deliver(job, "shop_transactions", sales[:1], sales[1:])
    assert_rows(
        job.sales.report().select("transaction_day", "total_quantity", "total_value"),
        [(MONDAY, 4, 12.0), (None, 2, 6.0)],
    )


def test_hourly_traffic_drops_duplicates_and_counts_late_events(
    spark, deliver, tmp_path
):
    job = HourlyTraffic(spark, str(tmp_path / "traffic"))
    same_instant = "2024-01-01T21:05:00.000-03:00"
    first_batch = make_log_rows(
        make_log_line("a", make_timestamp(5)),
        make_log_line("a", make_timestamp(5)),
        make_log_line("b", make_timestamp(60)),
        "cut off",
        None,
    )
    second_batch = make_log_rows(
        make_log_line("a", same_instant),
        make_log_line("a", make_timestamp(6)),
        make_log_line("c", make_timestamp(-60 * 24 * 400)),
    )
    deliver(job, "nav_logs", first_batch, second_batch)
    assert_rows(
        job.table.read(),
        [
            (make_timestamp(0), "view", 2),
            (make_timestamp(60), "view", 1),
            (make_timestamp(-60 * 24 * 400), "view", 1),
        ],
    )


def test_late_event_merges_two_sessions_across_midnight(spark, deliver, tmp_path):
    job = SessionStream(spark, str(tmp_path / "sessions"))
    first_batch = make_log_rows(
        make_log_line("a", make_timestamp(-30)),
        make_log_line("b", make_timestamp(30)),
        make_log_line("c", make_timestamp(60.01)),
        make_log_line("d", make_timestamp(0), user="v"),
    )
    second_batch = make_log_rows(
        make_log_line("e", make_timestamp(0), event="purchase"),
        make_log_line("a", make_timestamp(-30)),
        make_log_line("f", make_timestamp(45), user=None),
    )
    deliver(job, "nav_logs", first_batch, second_batch)
    expected = [
        ("u", make_timestamp(-30), make_timestamp(30), 3, 1),
        ("u", make_timestamp(60.01), make_timestamp(60.01), 1, 0),
        ("v", make_timestamp(0), make_timestamp(0), 1, 0),
    ]
    assert_rows(job.table.read(), expected)


@pytest.mark.parametrize("purchases_first", [True, False])
def test_purchase_clears_carts_from_preceding_hour_in_any_arrival_order(
    spark, deliver, tmp_path, purchases_first
):
    job = AbandonedCarts(spark, str(tmp_path / "carts"))
    cart_offsets = [-40.01, -40, -1, 20, 20.01, 20.01, 100, 130, 150.01]
    carts = make_log_rows(
        *(
            make_log_line("c", make_timestamp(offset), event="cart", sku="k")
            for offset in cart_offsets
        ),
        make_log_line("c", make_timestamp(0), event="cart", sku="other"),
    )
    purchases = make_log_rows(
        *(
            make_log_line("p", make_timestamp(offset), event="purchase", sku="k")
            for offset in (20, 125, 150)
        )
    )
    deliver(
        job,
        "nav_logs",
        *((purchases, carts) if purchases_first else (carts, purchases)),
    )
    assert_rows(
        job.table.read(),
        [
            *(("u", "k", make_timestamp(offset)) for offset in (-40.01, 20.01, 150.01)),
            ("u", "other", make_timestamp(0)),
        ],
    )


def test_sales_fact_applies_corrections_and_ignores_stale_updates(
    spark, deliver, tmp_path, monkeypatch
):
    job = SalesFactStream(
        create_df([("k", "Toys")], "sku string, category string"),
        str(tmp_path / "fact"),
    )
    initial_rows = [
        (0, MONDAY, make_export_line(txn_id, make_timestamp(-1)))
        for txn_id in ("moved", "cancelled", "untouched")
    ]
    corrections = [
        (1, WEDNESDAY, make_export_line("moved", make_timestamp(1), 3)),
        (1, WEDNESDAY, make_export_line("cancelled", make_timestamp(-1), 0)),
    ]
    stale_rows = [
        (2, TUESDAY, line)
        for line in (
            make_export_line("moved", make_timestamp(-1), 9),
            make_export_line("cancelled", make_timestamp(-1)),
            "{",
        )
    ]
    with monkeypatch.context() as patch:
        patch.setattr(job.table.changes, "read", None)
        deliver(job, "transaction_exports", initial_rows, corrections, stale_rows)
    expected = [("moved", TUESDAY, 3, 6.0), ("untouched", MONDAY, 1, 2.0)]
    assert_rows(
        job.table.read(),
        [
            (txn_id, "u", "k", day, "Toys", True, quantity, 2, amount)
            for txn_id, day, quantity, amount in expected
        ],
    )
    assert (
        job.table.changes.records().filter("transaction_id = 'untouched'").count() == 1
    )
    assert_rows(spark.read.parquet(job.rejects).select("line"), [("{",)])


@pytest.mark.parametrize(
    "job", [HourlyTraffic, SessionStream, AbandonedCarts, LineNumberer]
)
def test_sink_rejects_stream_with_different_checkpoint(spark, settings, tmp_path, job):
    settings({"spark.sql.shuffle.partitions": "1"})
    (tmp_path / "inbox").mkdir()
    if job is LineNumberer:
        (tmp_path / "inbox/lines.txt").write_text("line")
        stream_df = read_text_stream(spark, str(tmp_path / "inbox"))
    else:
        input_dir = write_tables(
            tmp_path / "inbox",
            nav_logs=make_log_rows(make_log_line("a", make_timestamp(0))),
        )
        stream_df = watch(spark, input_dir, SCHEMAS["nav_logs"])
    start(
        job(spark, str(tmp_path / "out")), stream_df, str(tmp_path / "own")
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start(
            job(spark, str(tmp_path / "out")), stream_df, str(tmp_path / "foreign")
        ).awaitTermination()


def test_csv_files_are_ingested_exactly_once_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "drop"
    records_dir = str(tmp_path / "records")
    input_dir.mkdir()
    raw_layer = RawLayer(spark, str(tmp_path / "raw"))
    for name, lines in {
        "z_2024-01-01.csv": ["k,old,,,1", "", "cut"],
        "a_2024-01-01.csv": ["k,mid,,,2", "k,new,,,3"],
    }.items():
        (input_dir / name).write_text("\n".join([PRODUCT_HEADER, *lines]))
        start(
            LineNumberer(spark, records_dir),
            read_text_stream(spark, str(input_dir)),
            str(tmp_path / "numbered"),
        ).awaitTermination()
        start(
            RawCollector(raw_layer, PRODUCTS),
            watch(spark, records_dir, PRODUCTS.schema),
            str(tmp_path / "landed"),
        ).awaitTermination()
    expected = [
        ("z_2024-01-01.csv", MONDAY, 4, 1, 1),
        ("a_2024-01-01.csv", MONDAY, 3, 2, 0),
    ]
    assert_rows(summarize_product_files(raw_layer.read(PRODUCTS)), expected)
    assert_rows(
        PRODUCTS.stage(raw_layer.read(PRODUCTS), ["sku", "product_name"]),
        [("k", "new")],
    )


def test_raw_layer_rejects_mixing_streaming_and_batch_ingestion(spark, tmp_path):
    df = create_df([(1, "list.csv", MONDAY, "k,,,,")], "product_files")
    batch_layer = RawLayer(spark, str(tmp_path / "landed"))
    streaming_layer = RawLayer(spark, str(tmp_path / "streamed"))
    batch_layer.land(PRODUCTS, df)
    with pytest.raises(ValueError, match="landed in batches"):
        RawCollector(batch_layer, PRODUCTS)
    backfill(RawCollector(streaming_layer, PRODUCTS), df, "line_id")
    with pytest.raises(ValueError, match="filled by a stream"):
        streaming_layer.land(PRODUCTS, df)

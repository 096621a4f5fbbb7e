"""Run the jobs on locations of your choice."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.categories import KNOWN_MISSPELLINGS
from siltworks.operators.frames import summary_frame
from siltworks.plans.catalog import queries as catalog_queries
from siltworks.plans.catalog.crawl import DEFAULT_PAGE_SIZE, CatalogApi, crawl
from siltworks.plans.catalog.documents import parse_responses
from siltworks.plans.catalog.load import load_documents
from siltworks.plans.catalog.reports import export_standard_reports
from siltworks.plans.catalog.stores import DatabaseStore, ModelStore, ParquetStore
from siltworks.plans.catalog.upkeep import copy_with_cascade_deletes
from siltworks.plans.learning import queries as learning_queries
from siltworks.plans.sales import queries as sales_queries
from siltworks.plans.sales.audit import store_repaired_products
from siltworks.plans.sales.incremental import DailySalesTable
from siltworks.plans.sales.ingest import ingest_csv
from siltworks.plans.sales.report import compare_reports, export_daily_sales
from siltworks.plans.warehouse import queries as warehouse_queries
from siltworks.plans.warehouse.merge import TransactionTable
from siltworks.plans.warehouse.raw import RawLayer, ingest_files
from siltworks.plans.warehouse.refresh import Warehouse
from siltworks.plans.warehouse.reprocess import DailyEventCounts
from siltworks.plans.warehouse.staging import LOGS, SOURCES, TRANSACTIONS
from siltworks.session import build_session
from siltworks.sources.day_table import Batch
from siltworks.sources.jdbc import Database
from siltworks.sources.rest import RecordedService, RequestSettings
from siltworks.sources.tables import SCHEMAS, read_input, read_table, store_table
from siltworks.streaming import queries as streaming_queries
from siltworks.streaming.landing import LineNumberer, RawCollector, read_text_stream
from siltworks.streaming.navigation import AbandonedCarts, HourlyTraffic, SessionStream
from siltworks.streaming.running import Job, start, watch
from siltworks.streaming.sales import DailySalesStream, SalesFactStream

Arguments = argparse.Namespace

_LOG_STREAMS = {
    "traffic": HourlyTraffic,
    "sessions": SessionStream,
    "carts": AbandonedCarts,
}


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return, by name, the jobs that need only a folder of tables."""
    return {
        name: job
        for module in (
            sales_queries,
            catalog_queries,
            warehouse_queries,
            streaming_queries,
            learning_queries,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_cli_input(
    spark: SparkSession, name: str, location: str, args: Arguments
) -> DataFrame:
    if args.format == "database":
        return Database.configured(spark).read_table(
            location, split_by=SCHEMAS[name].split()[0]
        )
    rejects = args.rejects or f"{args.output.rstrip('/')}-rejected"
    batch = f"/batch={args.batch}" if "batch" in args else ""
    return read_input(spark, name, location, args.format, f"{rejects}/{name}{batch}")


def _read_shop_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    transactions = _read_cli_input(spark, "shop_transactions", args.transactions, args)
    return transactions, _read_cli_input(spark, "shop_products", args.products, args)


def _open_model_store(spark: SparkSession, args: Arguments) -> ModelStore:
    if args.database:
        return DatabaseStore(Database.configured(spark))
    return ParquetStore(spark, args.model, clustered=True)


def _run_stream(job: Job, stream: DataFrame, args: Arguments) -> None:
    start(job, stream, args.checkpoint, args.every).awaitTermination()


def _print_superseded_folders(folders: Sequence[str]) -> None:
    if folders:
        print(
            "Earlier runs wrote these folders, which are superseded and can be removed:",
            *folders,
            sep="\n",
        )


def run_job(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job on a folder of tables, and show its result or store it as Parquet."""
    result = get_builtin_jobs()[args.job](spark, args.data)
    (store_table(result, args.output) if args.output else result).show()


def sales_report(spark: SparkSession, args: Arguments) -> None:
    """Export the daily sales report as CSV."""
    export_daily_sales(*_read_shop_inputs(spark, args), args.output)


def compare_sales(spark: SparkSession, args: Arguments) -> None:
    """Export the legacy and the corrected sales report, and show how they differ."""
    comparison = compare_reports(*_read_shop_inputs(spark, args), args.output)
    comparison.flags.show()
    comparison.summary.show()


def merge_sales(spark: SparkSession, args: Arguments) -> None:
    """Add a named batch of transactions to a stored daily sales table."""
    DailySalesTable(spark, args.output).merge(
        *_read_shop_inputs(spark, args), Batch(args.batch)
    )


def compact_sales(spark: SparkSession, args: Arguments) -> None:
    """Fold the partial sums of a merged daily sales table into final rows."""
    _print_superseded_folders(DailySalesTable(spark, args.table).table.compact())


def ingest_sales(spark: SparkSession, args: Arguments) -> None:
    """Load sales and product CSV files into typed tables, and set malformed records aside."""
    ingest_csv(spark, args.transactions, args.products, args.output).show()


def repair_products(spark: SparkSession, args: Arguments) -> None:
    """Store a repaired copy of the product list."""
    products = _read_cli_input(spark, "shop_products", args.products, args)
    store_repaired_products(
        products, args.output, dict(args.correct) or KNOWN_MISSPELLINGS
    )


def crawl_catalog(spark: SparkSession, args: Arguments) -> None:
    """Crawl collections of a REST service, or recordings of one, into the model."""
    headers = {**RequestSettings().headers, **dict(args.header)}
    settings = RequestSettings(
        headers, args.timeout, tuple(args.backoff), args.pause, args.connections
    )
    if args.recordings:
        listings = read_table(spark, args.recordings, "api_pages")
        api = CatalogApi.recorded(spark, args.recordings, settings, args.page_size)
    else:
        listings = summary_frame(spark, zip(args.listing), "listing string")
        api = CatalogApi.live(settings, args.page_size)
    result = crawl(listings, api, _open_model_store(spark, args), args.work)
    print(
        f"Processed {result.processed} entries: {dict(result.counts)}; aborted {result.aborted.count()} listings"
    )
    if result.counts["failed"]:
        result.failures.filter("gave_up").groupBy(
            "kind", "error", "status", "message"
        ).count().show(truncate=False)


def load_catalog(spark: SparkSession, args: Arguments) -> None:
    """Load landed documents into the model."""
    documents = parse_responses(read_input(spark, "api_entities", args.responses))
    species = RecordedService(read_input(spark, "api_species", args.species))
    load_documents(
        documents, _open_model_store(spark, args), species, args.rejects
    ).groupBy("outcome").count().show()


def catalog_reports(spark: SparkSession, args: Arguments) -> None:
    """Export the nine standard reports of the model as CSV."""
    for report, records in export_standard_reports(
        _open_model_store(spark, args), args.output
    ).items():
        print(f"{report}: {records} records")


def delete_from_catalog(spark: SparkSession, args: Arguments) -> None:
    """Copy the model to a new folder without the requested rows and those that point to them."""
    requests = read_input(spark, "delete_requests", args.requests)
    copy_with_cascade_deletes(
        _open_model_store(spark, args),
        requests,
        ParquetStore(spark, args.output, clustered=True),
    ).show()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Land the sources, and rebuild the tables that are out of date or were left unfinished."""
    if args.format == "text":
        locations = {name: f"{args.sources}/{name}" for name in SOURCES}
    else:
        locations = {
            name: f"{args.sources}/{source.input_table}.parquet"
            for name, source in SOURCES.items()
        }
    inputs = {
        name: read_input(spark, SOURCES[name].input_table, locations[name], args.format)
        for name in args.land
    }
    Warehouse(spark, args.warehouse).refresh(inputs, args.rebuild).show(truncate=False)


def merge_exports(spark: SparkSession, args: Arguments) -> None:
    """Upsert a named batch of exported transactions into a stored staging table."""
    lines = read_input(spark, TRANSACTIONS.input_table, args.exports, args.format)
    stored = TransactionTable(spark, args.output)
    stored.merge(lines, args.batch)
    if args.compact:
        _print_superseded_folders(stored.compact())


def land_files(spark: SparkSession, args: Arguments) -> None:
    """Land a range of days from folders of day folders in the raw layer."""
    ingest_files(spark, dict(args.source), args.raw, *args.days)


def reprocess(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a range of days of the stored event counts from the raw layer."""
    DailyEventCounts(RawLayer(spark, args.raw), args.output).reprocess(*args.days)


def number_files(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of CSV or log files, and turn their lines into records for the other streams."""
    _run_stream(
        LineNumberer(spark, args.output), read_text_stream(spark, args.watch), args
    )


def collect(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of records, and land them in the raw layer at the output."""
    source = SOURCES[args.source]
    _run_stream(
        RawCollector(RawLayer(spark, args.output), source),
        watch(spark, args.watch, source.schema),
        args,
    )


def follow_logs(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of log records, and keep hourly traffic, sessions or abandoned carts current."""
    _run_stream(
        _LOG_STREAMS[args.table](spark, args.output),
        watch(spark, args.watch, LOGS.schema),
        args,
    )


def follow_sales(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of shop transactions, and keep the daily sales table current."""
    job = DailySalesStream(
        read_input(spark, "shop_products", args.products), args.output
    )
    _run_stream(job, watch(spark, args.watch, SCHEMAS["shop_transactions"]), args)


def follow_exports(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of exported transactions, and keep the sales fact current. Needs the product dimension."""
    job = SalesFactStream(spark.read.parquet(args.products), args.output)
    _run_stream(job, watch(spark, args.watch, TRANSACTIONS.schema), args)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Return the parser, with one subcommand per function above."""
    parser = argparse.ArgumentParser(prog="siltworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Arguments], None], *required: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        for name in required:
            sub.add_argument(f"--{name}", required=True)
        return sub

    sub = command(run_job, "data")
    sub.add_argument(
        "job", choices=get_builtin_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    sub.add_argument("--output")
    _add_sales_commands(command)
    _add_catalog_commands(command)
    _add_warehouse_commands(command)
    _add_stream_commands(command)
    return parser


def _add_sales_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    shop = ("transactions", "products", "output")
    command(ingest_sales, *shop)
    command(compact_sales, "table")
    repair = command(repair_products, "products", "output")
    repair.add_argument(
        "--correct", type=_pair, action="append", default=[], metavar="WRONG=RIGHT"
    )
    for sub in (
        command(sales_report, *shop),
        command(compare_sales, *shop),
        command(merge_sales, *shop, "batch"),
        repair,
    ):
        sub.add_argument(
            "--format",
            choices=["parquet", "csv", "table", "database"],
            default="parquet",
        )
        sub.add_argument(
            "--rejects",
            metavar="FOLDER",
            help="for malformed CSV records; by default <output>-rejected",
        )


def _add_catalog_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    defaults = RequestSettings()
    crawler = command(crawl_catalog, "work")
    service = crawler.add_mutually_exclusive_group(required=True)
    service.add_argument(
        "--listing",
        action="append",
        metavar="URL",
        help="a collection to crawl; repeatable",
    )
    service.add_argument(
        "--recordings", metavar="FOLDER", help="recorded answers to crawl instead"
    )
    crawler.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    crawler.add_argument(
        "--header", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    crawler.add_argument("--timeout", type=float, default=defaults.timeout)
    crawler.add_argument(
        "--backoff",
        type=float,
        nargs="*",
        default=defaults.backoff,
        help="seconds before each retry",
    )
    crawler.add_argument(
        "--pause",
        type=float,
        default=defaults.pause,
        help="seconds between any two requests",
    )
    crawler.add_argument("--connections", type=int, default=defaults.connections)
    loader = command(load_catalog, "responses", "species", "rejects")
    for sub in (
        crawler,
        loader,
        command(catalog_reports, "output"),
        command(delete_from_catalog, "requests", "output"),
    ):
        model = sub.add_mutually_exclusive_group(required=True)
        model.add_argument(
            "--model", metavar="FOLDER", help="the model is in Parquet folders"
        )
        model.add_argument(
            "--database",
            action="store_true",
            help="the model is in the configured database",
        )


def _add_warehouse_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    refresher = command(refresh, "sources", "warehouse")
    refresher.add_argument(
        "--land",
        nargs="*",
        choices=SOURCES,
        default=list(SOURCES),
        help="the sources to land anew",
    )
    refresher.add_argument(
        "--rebuild",
        action="store_true",
        help="also rebuild the tables that are up to date",
    )
    merger = command(merge_exports, "exports", "output", "batch")
    merger.add_argument(
        "--compact",
        action="store_true",
        help="then store the table anew without replaced versions",
    )
    for sub in (refresher, merger):
        sub.add_argument("--format", choices=["parquet", "text"], default="parquet")
    days = {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "metavar": ("FIRST", "LAST"),
    }
    command(reprocess, "raw", "output").add_argument("--days", **days)
    lander = command(land_files, "raw")
    lander.add_argument("--days", **days)
    lander.add_argument(
        "--source", type=_pair, action="append", required=True, metavar="NAME=FOLDER"
    )


def _add_stream_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    def stream(
        action: Callable[[SparkSession, Arguments], None], *required: str
    ) -> argparse.ArgumentParser:
        sub = command(action, "watch", "output", "checkpoint", *required)
        sub.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; without it, stop when caught up",
        )
        return sub

    stream(number_files)
    stream(collect).add_argument("source", choices=SOURCES)
    stream(follow_logs).add_argument("table", choices=_LOG_STREAMS)
    stream(follow_sales, "products")
    stream(follow_exports, "products")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(), args)

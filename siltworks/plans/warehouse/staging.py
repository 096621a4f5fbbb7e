"""Definitions of the four sources and the rules that clean their raw rows into staging tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trim, when

from siltworks.functions.categories import CATEGORIES, KNOWN_MISSPELLINGS
from siltworks.functions.text import apply_corrections, empty_as_null, match_ignore_case
from siltworks.operators.keyed import first_per_key, latest_per_key
from siltworks.operators.sessions import sessionize
from siltworks.plans.warehouse import scans
from siltworks.scratch import pin
from siltworks.sources.tables import SCHEMAS, read_payloads, store_table

USABLE = "usable"
REJECTED = "rejected"
IGNORED = "ignored"


@dataclass(frozen=True)
class Source:
    """A raw source and its staging rules.

    A parsed row is valid if none of its `required` columns is null. `choose` deduplicates valid rows
    by `key`, ranking them by `order`. Without a key, all valid rows are kept.
    """

    name: str
    input_table: str
    payload: str
    staging_table: str
    scan: Callable[[DataFrame, Collection[str]], DataFrame]
    required: Sequence[str]
    columns: Sequence[str]
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    choose: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = (
        latest_per_key
    )
    is_record: Callable[[], Column] = lambda: lit(True)

    @property
    def schema(self) -> str:
        """The schema of the raw table."""
        return SCHEMAS[self.input_table]

    def classify(
        self, raw_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse raw rows and add their validation status as `fate`: usable, rejected, or ignored (not a data row).

        If `columns` is given, only those and the required columns are computed.
        """
        has_required = reduce(and_, map(isnotnull, self.required))
        status = (
            when(~self.is_record(), IGNORED)
            .when(has_required, USABLE)
            .otherwise(REJECTED)
        )
        scan_columns = [*self.required, *(self.columns if columns is None else columns)]
        return self.scan(raw_df, scan_columns).withColumn("fate", status)

    def usable(
        self, raw_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all valid rows, including superseded versions, optionally selecting only `columns`."""
        columns = columns or self.columns
        parsed = self.scan(raw_df.filter(self.is_record()), [*self.required, *columns])
        return parsed.dropna(subset=list(self.required)).select(*columns)

    def keep_one_per_key(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate valid rows by the source's key, if it has one."""
        return self.choose(valid_df, self.key, self.order) if self.key else valid_df

    def stage(
        self, raw_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the staging rows. Pass `columns` to avoid parsing and shuffling unused columns."""
        columns = columns or self.columns
        scan_columns = list(dict.fromkeys([*columns, *self.key, *self.order]))
        return self.keep_one_per_key(self.usable(raw_df, scan_columns)).select(*columns)

    def stage_with_rejects(self, raw_df: DataFrame, rejects_path: str) -> DataFrame:
        """Write rejected raw rows unchanged to `rejects_path` and return the staging rows, parsing only once."""
        is_rejected = col("fate") == REJECTED
        classified = pin(
            self.classify(raw_df).withColumn(
                self.payload, when(is_rejected, col(self.payload))
            )
        )
        store_table(
            classified.filter(is_rejected).select(*raw_df.columns), rejects_path
        )
        return self.keep_one_per_key(
            classified.filter(col("fate") == USABLE).select(*self.columns)
        )


def stage_source(
    spark: SparkSession, data_dir: str, source: Source, *columns: str
) -> DataFrame:
    """Stage a source from `data_dir` without writing it, optionally selecting only `columns`."""
    return source.stage(read_payloads(spark, data_dir, source.input_table), columns)


def scan_normalized_products(lines: DataFrame, wanted: Collection[str]) -> DataFrame:
    """Parse product lines, trim string columns and normalize the spelling of known categories."""
    trimmed = {
        name: empty_as_null(trim(name))
        for name in ("sku", "product_name", "category", "subcategory")
    }
    category = coalesce(
        match_ignore_case(col("category"), CATEGORIES),
        apply_corrections(col("category"), KNOWN_MISSPELLINGS),
    )
    return (
        scans.scan_products(lines, [*trimmed, *wanted])
        .withColumns(trimmed)
        .withColumn("category", category)
    )


def with_session_ids(events: DataFrame) -> DataFrame:
    """Add `session_no`, `session_id` and `session_start` to staged events.

    The events are read twice, but both reads reuse the deduplication shuffle.
    """
    return sessionize(events, "user_id", "ts")


TRANSACTIONS = Source(
    name="transactions",
    input_table="transaction_exports",
    payload="line",
    staging_table="stg_transactions",
    scan=scans.scan_transactions,
    required=["transaction_id", "sku", "sold_at", "quantity"],
    columns=[
        "transaction_id",
        "user_id",
        "sku",
        "sold_at",
        "quantity",
        "price",
        "channel",
        "ingest_date",
        "line_id",
    ],
    key=["transaction_id"],
    order=["ingest_date", "line_id"],
)
PRODUCTS = Source(
    name="products",
    input_table="product_files",
    payload="line",
    staging_table="stg_products",
    scan=scan_normalized_products,
    required=["sku"],
    columns=[*scans.PRODUCT_FIELDS, "ingest_date", "line_id"],
    key=["sku"],
    order=["ingest_date", "line_id"],
    is_record=scans.is_product_record,
)
LOGS = Source(
    name="logs",
    input_table="nav_logs",
    payload="line",
    staging_table="stg_logs",
    scan=scans.scan_logs,
    required=["event_id", "event", "ts"],
    columns=[
        "event_id",
        "ts",
        "user_id",
        "device_id",
        "event",
        "page",
        "sku",
        "source",
        "value",
        "line_id",
    ],
    key=["event_id"],
    order=["line_id"],
    choose=first_per_key,
)
OFFERS = Source(
    name="api",
    input_table="partner_feeds",
    payload="body",
    staging_table="stg_partner_offers",
    scan=scans.scan_offers,
    required=["sku"],
    columns=[
        "record_id",
        "partner",
        "ingest_date",
        "sku",
        "price",
        "stock",
        "lead_days",
    ],
)
SOURCES = {source.name: source for source in (TRANSACTIONS, PRODUCTS, LOGS, OFFERS)}

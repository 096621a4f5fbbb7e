"""Parsers that extract typed columns from the four raw payload formats.

Each scan keeps the raw columns and appends all of its parsed columns, or only those listed in `wanted`.
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    isnotnull,
    isnull,
    try_variant_get,
    when,
)

from siltworks.functions.json_values import (
    VARIANT_LEAF_TYPE,
    TEXT_LEAF_TYPE,
    as_number,
    as_text,
    as_raw_text,
    coalesce_json,
    quote_long_decimals,
)
from siltworks.functions.numbers import MONEY_TYPE, parse_integer, parse_money
from siltworks.functions.text import empty_as_null
from siltworks.functions.times import from_epoch_millis, parse_instant
from siltworks.operators.frames import with_columns_once
from siltworks.operators.payloads import with_parsed_json
from siltworks.session import built_once
from siltworks.sources.csv_files import CSV_FIELD_PATTERN
from siltworks.sources.text_files import read_lines

PRODUCT_FIELDS = ("sku", "product_name", "category", "subcategory", "list_price")
PRODUCT_HEADER = ",".join(PRODUCT_FIELDS)

# Spark's CSV parser raises on very wide lines, so it only receives lines that match this pattern.
_PRODUCT_RECORD_PATTERN = rf"\A{','.join([CSV_FIELD_PATTERN] * len(PRODUCT_FIELDS))}\z"

# JSON paths of each field across partner schemas, in order of precedence. Cents are used only if price is missing.
OFFER_PATHS = {
    "sku": ("sku", "item.code", "productCode"),
    "price": ("price", "item.price"),
    "cents": ("priceCents",),
    "stock": ("stock", "available", "qty"),
    "lead_days": ("lead_days", "leadDays"),
}


class _PayloadSpec(NamedTuple):
    """The output columns of a JSON payload, and the leaf paths and types that each one requires."""

    leaves: dict[str, dict[str, str]]
    columns: dict[str, Column]

    def scan(
        self, raw_df: DataFrame, payload: Column, wanted: Collection[str] | None
    ) -> DataFrame:
        names = [name for name in self.columns if wanted is None or name in wanted]
        parsed = with_parsed_json(
            raw_df,
            payload,
            {
                path: dtype
                for name in names
                for path, dtype in self.leaves[name].items()
            },
        )
        return with_columns_once(
            parsed, *(self.columns[name].alias(name) for name in names)
        ).drop("json")


def _get_json_value(path: str) -> Column:
    return col(f"json.{path}")


def _get_json_text(path: str) -> Column:
    return empty_as_null(as_text(_get_json_value(path)))


def scan_transactions(
    exports: DataFrame, wanted: Collection[str] | None = None
) -> DataFrame:
    """Parse lines exported from a document database, unwrapping `$oid`, `$date` and `$number...`.

    `corrupt` flags lines that are not JSON objects. Otherwise, an unparseable value nulls only its own column.
    """
    return _transaction_payload_spec().scan(
        exports, quote_long_decimals(col("line"), "price"), wanted
    )


def read_transaction_exports(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Read and parse the JSON Lines files in `<folder>/<YYYY-MM-DD>`, optionally for a single `day`."""
    return scan_transactions(
        read_lines(spark, folder, day).select("line_id", "ingest_date", "line")
    )


@built_once
def _transaction_payload_spec() -> _PayloadSpec:
    def unwrap(path: str, wrapper: str) -> Column:
        return as_text(
            try_variant_get(_get_json_value(path), f"$.{wrapper}", TEXT_LEAF_TYPE)
        )

    def get_number_text(path: str, wrapper: str) -> Column:
        return coalesce(unwrap(path, wrapper), as_raw_text(_get_json_value(path)))

    date_path = "transaction_date.$date"
    leaves = {
        "corrupt": {},
        "transaction_id": {"_id.$oid": TEXT_LEAF_TYPE},
        "sold_at": {date_path: VARIANT_LEAF_TYPE},
    }
    leaves |= {name: {name: TEXT_LEAF_TYPE} for name in ("user_id", "sku", "channel")}
    leaves |= {name: {name: VARIANT_LEAF_TYPE} for name in ("quantity", "price")}
    millis = parse_integer(unwrap(date_path, "$numberLong"), "bigint")
    columns = {
        "corrupt": isnull("json"),
        "transaction_id": _get_json_text("_id.$oid"),
        "user_id": _get_json_text("user_id"),
        "sku": _get_json_text("sku"),
        "sold_at": coalesce(
            parse_instant(as_text(_get_json_value(date_path))),
            from_epoch_millis(millis),
        ),
        "quantity": parse_integer(get_number_text("quantity", "$numberInt")),
        "price": parse_money(get_number_text("price", "$numberDecimal")),
        "channel": _get_json_text("channel"),
    }
    return _PayloadSpec(leaves, columns)


def is_product_record() -> Column:
    """Check whether a product file's `line` is a data row: not null, empty or the header."""
    return isnotnull("line") & ~col("line").isin("", PRODUCT_HEADER)


def scan_products(lines: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """Parse product CSV lines, preserving whitespace. `corrupt` flags lines without exactly five fields."""
    schema = ", ".join(f"{name} string" for name in (*PRODUCT_FIELDS, "malformed"))
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    record = when(col("line").rlike(_PRODUCT_RECORD_PATTERN), col("line"))
    parsed = with_columns_once(
        lines, from_csv(record, schema, options).alias("_fields")
    )
    is_valid = isnotnull("_fields") & isnull("_fields.malformed")
    fields = {name: when(is_valid, col("_fields")[name]) for name in PRODUCT_FIELDS}
    fields["list_price"] = parse_money(fields["list_price"])
    columns = {"corrupt": ~is_valid, **fields}
    columns_to_drop = [
        name for name in columns if wanted is not None and name not in wanted
    ]
    return parsed.withColumns(columns).drop("_fields", *columns_to_drop)


def read_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the CSV files under `folder`, skipping headers. Each record keeps its `file_name` and `line`."""
    return scan_products(
        read_lines(spark, folder).drop("received_at").filter(is_product_record())
    )


def scan_logs(lines: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """Parse JSON navigation log lines into events."""
    return _log_payload_spec().scan(lines, col("line"), wanted)


@built_once
def _log_payload_spec() -> _PayloadSpec:
    text_paths = {
        name: name for name in ("event_id", "user_id", "device_id", "event", "page")
    }
    text_paths |= {"sku": "props.sku", "source": "props.source"}
    columns = {name: _get_json_text(path) for name, path in text_paths.items()}
    columns |= {
        "ts": parse_instant(as_text(_get_json_value("ts"))),
        "value": as_number(_get_json_value("props.value"), MONEY_TYPE),
    }
    leaves = {name: {path: TEXT_LEAF_TYPE} for name, path in text_paths.items()} | {
        "ts": {"ts": TEXT_LEAF_TYPE},
        "value": {"props.value": VARIANT_LEAF_TYPE},
    }
    return _PayloadSpec(leaves, columns)


def scan_offers(feeds: DataFrame, wanted: Collection[str] | None = None) -> DataFrame:
    """Parse offers in any partner schema. Each column takes the first non-null value among its JSON paths."""
    return _offer_payload_spec().scan(
        feeds, quote_long_decimals(col("body"), "price"), wanted
    )


@built_once
def _offer_payload_spec() -> _PayloadSpec:
    values = {
        name: coalesce_json(*map(_get_json_value, paths))
        for name, paths in OFFER_PATHS.items()
    }
    price_from_cents = (
        parse_integer(as_raw_text(values["cents"]), "decimal(18,0)") / 100
    ).cast(MONEY_TYPE)
    columns = {
        "sku": empty_as_null(as_text(values["sku"])),
        "price": when(values["price"].isNull(), price_from_cents).otherwise(
            parse_money(as_raw_text(values["price"]))
        ),
        "stock": when(values["stock"].isNull(), 0).otherwise(
            parse_integer(as_raw_text(values["stock"]))
        ),
        "lead_days": parse_integer(as_raw_text(values["lead_days"])),
    }
    leaves = {
        name: dict.fromkeys(paths, VARIANT_LEAF_TYPE)
        for name, paths in OFFER_PATHS.items()
    }
    leaves["price"] |= leaves.pop("cents")
    return _PayloadSpec(leaves, columns)

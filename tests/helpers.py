"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.sources.tables import SCHEMAS


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or a key of `SCHEMAS`; naive timestamps are UTC."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write lists of tuples as Parquet tables using their `SCHEMAS` entries, and return the directory."""
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(rows, name), data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each `SCHEMAS` table found in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(f"{data_dir}/{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    """Sort by non-float values first, so floating-point error cannot misalign the rows being compared."""
    floats = [value for value in row if isinstance(value, float)]
    return repr([0 if isinstance(value, float) else value for value in row]), floats


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps converted to naive UTC."""
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order, comparing floats with a tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=1e-11, abs_tol=1e-12
                ), f"{actual_row} != {expected_row}"
            else:
                assert left == right, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, connection, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    result = connection.sql(sql)
    assert df.columns == result.columns
    assert_rows(df, result.fetchall())


def read_csv_records(export_dir) -> list[list[str]]:
    """Read the records from all part files of a CSV export, in file order, skipping headers."""
    records = []
    for path in sorted(Path(export_dir).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def get_file_mtimes(directory) -> dict[str, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_shuffle_rows(df: DataFrame) -> float:
    """Execute a DataFrame and return the row count of its largest shuffle, to three significant digits."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


def make_log_line(event_id, ts, user="u", event="view", **fields) -> str:
    """Build a synthetic navigation log line. `sku`, `source` and `value` are nested under `props`."""
    props = {
        name: fields.pop(name) for name in ("sku", "source", "value") if name in fields
    }
    ts_str = ts if isinstance(ts, str) else f"{ts.isoformat()}Z"
    return json.dumps(
        {
            "event_id": event_id,
            "ts": ts_str,
            "user_id": user,
            "event": event,
            "props": props,
            **fields,
        }
    )


def make_export_line(
    transaction_id: str, sold_at: datetime, quantity=1, user="u"
) -> str:
    """Build a synthetic transaction export line."""
    extended_json = {
        "_id": {"$oid": transaction_id},
        "transaction_date": {"$date": f"{sold_at.isoformat()}Z"},
    }
    return json.dumps(
        {**extended_json, "user_id": user, "sku": "k", "quantity": quantity, "price": 2}
    )

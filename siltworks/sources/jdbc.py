"""Parallel reads and atomic appends for relational databases over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, encode, octet_length, raise_error, when

from siltworks.operators.relational import ColumnSpec, TableSpec
from siltworks.scratch import pin_as_table
from siltworks.session import map_concurrently, is_local_mode

SETTINGS_PREFIX = "spark.siltworks.jdbc."

_ROWS_PER_ROUND_TRIP = 10_000
_MAX_COPY_ATTEMPTS = 3
_DERBY_MAX_VARCHAR_LENGTH = 32_672
# Additional connections to the same embedded table only add contention.
_EMBEDDED_CONNECTIONS = 2


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `connections` limits the number of concurrent tasks per table.

    Table and column names are standard SQL quoted identifiers, so they are case-sensitive.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database that `spark.siltworks.jdbc.url` names.

        The settings `user`, `password`, `driver` and `connections` under the same prefix are optional.
        """
        names = ("url", "user", "password", "driver", "connections")
        settings = {
            name: value
            for name in names
            if (value := spark.conf.get(SETTINGS_PREFIX + name, None))
        }
        if "url" not in settings:
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a whole table; see `read_query`."""
        return self._read(_quote_identifiers(table), split_by)

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Read a query result using the schema reported by the database.

        `split_by` is an optional integer partition column for parallel range reads. The outer ranges
        are unbounded and one partition includes nulls, so partitioning never changes the result.
        """
        return self._read(f"({query}) AS result", split_by)

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._numbers(f"SELECT COUNT(*) FROM {_quote_identifiers(table)}")[0]

    def create_tables(self, specs: Sequence[TableSpec]) -> None:
        """Create any missing tables with their constraints and indexes. `specs` must list parent tables first."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), None, None
            )
            existing = set()
            while result_set.next():
                existing.add(result_set.getString("TABLE_NAME"))
        self.execute(
            [
                statement
                for spec in specs
                if spec.name not in existing
                for statement in self.ddl(spec)
            ]
        )

    def append(
        self, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
    ) -> dict[str, int]:
        """Append to several keyed tables in one transaction and return the inserted row count for each.

        Spark tasks commit independently, so they write to staging tables without constraints. The database
        then inserts the staged rows in `specs` order. A crash or constraint violation leaves every target
        table unchanged, as does a string too long for the database, which is rejected rather than truncated.
        """
        if self._is_derby:
            tables = {
                name: _enforce_max_text_length(df, name) for name, df in tables.items()
            }
        with self.copies_of(tables) as staging_tables:
            inserted_counts = self.execute(
                [
                    self._move_into_place(spec, staging_tables[spec.name])
                    for spec in specs
                ]
            )
        return {spec.name: count for spec, count in zip(specs, inserted_counts)}

    @contextmanager
    def copies_of(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Load DataFrames into staging tables, yield the table names, and drop the tables on exit.

        A task that fails just after committing is retried and writes duplicates. A row count check
        detects this and triggers a reload. Each DataFrame is materialized once up front using all
        executors; only the JDBC write is subject to the connection limit.
        """
        materialized = dict(
            zip(tables, map_concurrently(self.spark, pin_as_table, tables.values()))
        )
        tables = {name: table.rows for name, table in materialized.items()}
        expected_counts = {name: table.counted for name, table in materialized.items()}
        for _ in range(_MAX_COPY_ATTEMPTS):
            with self._staged(tables) as staging_tables:
                if all(
                    self.count(staging_tables[name]) == count
                    for name, count in expected_counts.items()
                ):
                    yield staging_tables
                    return
        raise RuntimeError(
            f"The database did not end up with exactly these rows: {expected_counts}"
        )

    @contextmanager
    def _staged(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        staging_tables = {name: f"{name}_{uuid.uuid4().hex[:12]}" for name in tables}
        try:
            map_concurrently(
                self.spark,
                lambda name: self._write(tables[name], staging_tables[name]),
                tables,
            )
            yield staging_tables
        finally:
            for table in staging_tables.values():
                # The write may have failed before creating its staging table.
                with suppress(Py4JJavaError):
                    self.execute([f"DROP TABLE {_quote_identifiers(table)}"])

    def execute(self, statements: Sequence[str]) -> list[int]:
        """Execute statements in one transaction and return the affected row count for each."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeLargeUpdate(statement)
                    for statement in statements
                ]
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()
        return row_counts

    def ddl(self, spec: TableSpec) -> list[str]:
        """Return the DDL statements that create a table and its indexes."""
        definitions = [self._column_definition(column) for column in spec.columns]
        constraints = {
            "PRIMARY KEY": list(spec.primary_key),
            "UNIQUE": list(spec.unique),
        }
        if self._is_derby:
            # Derby ignores trailing spaces in comparisons. Add the length to the key to keep padded strings distinct.
            for column in spec.columns:
                keys_with_column = [
                    key for key in constraints.values() if column.name in key
                ]
                if keys_with_column and column.data_type == "string":
                    length_col = f"{column.name}_length"
                    definitions.append(
                        f"{_quote_identifiers(length_col)} INT NOT NULL GENERATED ALWAYS AS (LENGTH({_quote_identifiers(column.name)}))"
                    )
                    for key in keys_with_column:
                        key.append(length_col)
        definitions += [
            f"{key_type} ({_quote_identifiers(*key)})"
            for key_type, key in constraints.items()
            if key
        ]
        # Derby indexes foreign keys automatically.
        auto_indexed = [key.name for key in spec.foreign_keys] if self._is_derby else []
        indexes = [
            f"CREATE INDEX {_quote_identifiers(f'{spec.name}_by_{name}')} ON {_quote_identifiers(spec.name)} ({_quote_identifiers(name)})"
            for name in spec.lookups
            if name not in auto_indexed
        ]
        return [
            f"CREATE TABLE {_quote_identifiers(spec.name)} ({', '.join(definitions)})",
            *indexes,
        ]

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _column_type(self, column: ColumnSpec) -> str:
        if column.data_type != "string":
            return column.data_type.upper()
        if self._is_derby:
            # Derby measures length in UTF-16 code units, and a code point may need two.
            return f"VARCHAR({2 * column.max_length if column.max_length else _DERBY_MAX_VARCHAR_LENGTH})"
        return f"VARCHAR({column.max_length})" if column.max_length else "TEXT"

    def _column_definition(self, column: ColumnSpec) -> str:
        definition = f"{_quote_identifiers(column.name)} {self._column_type(column)}"
        if column.default is not None:
            definition += f" DEFAULT {str(column.default).upper()}"
        if column.required:
            definition += " NOT NULL"
        if column.references:
            definition += f' REFERENCES {_quote_identifiers(column.references)} ("id") ON DELETE CASCADE'
        return definition

    def _move_into_place(self, spec: TableSpec, staging_table: str) -> str:
        def build_select_expr(column: ColumnSpec) -> str:
            # Spark writes strings to Derby staging tables as CLOBs.
            needs_cast = self._is_derby and column.data_type == "string"
            name = _quote_identifiers(column.name)
            return (
                f"CAST({name} AS VARCHAR({_DERBY_MAX_VARCHAR_LENGTH}))"
                if needs_cast
                else name
            )

        return (
            f"INSERT INTO {_quote_identifiers(spec.name)} ({_quote_identifiers(*spec.column_names)}) "
            f"SELECT {', '.join(map(build_select_expr, spec.columns))} FROM {_quote_identifiers(staging_table)}"
        )

    def _read(self, relation: str, split_by: str | None) -> DataFrame:
        options = {
            **self.properties,
            "url": self.url,
            "dbtable": relation,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
        }
        # Disable predicate pushdown for Derby, where a filter on "hp" would also match "hp ".
        options["pushDownPredicate"] = not self._is_derby
        if split_by:
            column = _quote_identifiers(split_by)
            low, high = self._numbers(
                f"SELECT MIN({column}), MAX({column}) FROM {relation}"
            )
            options.update(
                partitionColumn=split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        return self.spark.read.format("jdbc").options(**options).load()

    def _write(self, df: DataFrame, table: str) -> None:
        options = {"batchsize": _ROWS_PER_ROUND_TRIP, "numPartitions": self.connections}
        df.write.options(**options).jdbc(
            self.url, _quote_identifiers(table), properties=dict(self.properties)
        )

    def _numbers(self, query: str) -> list[int]:
        """Return the single row of an aggregate query as integers, with 0 for null."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _connect(self) -> Iterator:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # Register the driver so that DriverManager can find a class loaded through --jars.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an empty in-memory Derby database.

    The embedded database is dropped on exit. Cluster executors cannot reach it, so the fallback is
    only available in local mode.
    """
    if spark.conf.get(SETTINGS_PREFIX + "url", None) or not is_local_mode(spark):
        yield Database.configured(spark)
        return
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:siltworks_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true", connections=_EMBEDDED_CONNECTIONS)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _enforce_max_text_length(df: DataFrame, table: str) -> DataFrame:
    """Add checks that raise on strings Derby would truncate when casting. Length is in UTF-16 code units."""
    for name in (name for name, dtype in df.dtypes if dtype == "string"):
        too_long = (
            octet_length(encode(name, "UTF-16BE")) > 2 * _DERBY_MAX_VARCHAR_LENGTH
        )
        length_error = raise_error(
            f"{table}.{name} holds a text of over {_DERBY_MAX_VARCHAR_LENGTH} characters."
        )
        df = df.withColumn(name, when(too_long, length_error).otherwise(col(name)))
    return df


def _quote_identifiers(*names: str) -> str:
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)

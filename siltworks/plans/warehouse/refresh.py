"""Restartable, layer-by-layer refresh of the whole warehouse."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.frames import summary_frame
from siltworks.plans.warehouse import dashboards, marts
from siltworks.plans.warehouse.raw import RawLayer
from siltworks.plans.warehouse.staging import LOGS, SOURCES, Source, with_session_ids
from siltworks.session import map_concurrently
from siltworks.sources.files import Location, CommitLog
from siltworks.sources.tables import store_table

# Maps each derived table to its transform function and upstream tables.
_MODELS = {
    "analytics": {
        "fct_sales": (
            marts.sales_fact,
            ["staging/stg_transactions", "staging/stg_products"],
        ),
        "dim_products": (marts.product_dimension, ["staging/stg_products"]),
        "dim_users": (marts.user_dimension, ["staging/stg_logs"]),
        "agg_navigation": (marts.daily_funnel, ["staging/stg_logs"]),
    },
    "dashboard": {
        "sales_by_period_category": (
            dashboards.sales_by_period_category,
            ["analytics/fct_sales"],
        ),
        "product_performance": (
            dashboards.product_performance,
            ["analytics/fct_sales", "analytics/dim_products"],
        ),
        "conversion_funnel": (
            dashboards.conversion_funnel,
            ["analytics/agg_navigation"],
        ),
    },
}


class Warehouse:
    """Stores tables in `<location>/<layer>/<table>`, rejected rows in `rejected` and run metadata in `_runs`.

    Each table's commit log records the upstream versions it was built from. This lets an interrupted
    run resume, skips tables whose inputs are unchanged, and ensures new input is always detected.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.raw = RawLayer(spark, f"{location}/raw")
        self._runs = Location(spark, location) / "_runs"

    def read(self, table: str) -> DataFrame:
        """Return a stored table above the raw layer, named like `analytics/fct_sales`."""
        return self.spark.read.parquet(f"{self.location}/{table}")

    def refresh(
        self, inputs: Mapping[str, DataFrame], rebuild: bool = False
    ) -> DataFrame:
        """Ingest `inputs`, keyed by source name, and build every incomplete or stale table.

        A source without input keeps its raw rows. `rebuild` forces a rebuild of all downstream tables,
        which is needed after their logic changes. Returns `layer`, `table_name`, `row_count` and whether
        the table was `refreshed` in this run.
        """
        finished_runs = CommitLog(self._runs / "finished")
        run_no = finished_runs.last() + 1
        plans = {layer: {} for layer in ("staging", *_MODELS)}
        for name, source in SOURCES.items():
            plans["staging"][source.staging_table] = partial(self._stage, source), [
                f"raw/{name}"
            ]
        for layer, models in _MODELS.items():
            for name, (transform, dependencies) in models.items():
                plans[layer][name] = (
                    partial(self._derive, transform, dependencies),
                    dependencies,
                )

        def ingest_source(name: str) -> dict:
            with self._reported(run_no, f"raw/{name}") as record:
                record |= self._land(run_no, SOURCES[name], inputs.get(name))
            return record

        def build_table(layer: str, name: str) -> dict:
            transform, dependencies = plans[layer][name]
            with self._reported(run_no, f"{layer}/{name}") as record:
                built_from = [
                    records[dependency]["version"] for dependency in dependencies
                ]
                record |= self._build(
                    run_no, f"{layer}/{name}", transform, built_from, rebuild
                )
            return record

        records = {}
        for layer, names in {"raw": SOURCES, **plans}.items():
            results = map_concurrently(
                self.spark,
                ingest_source if layer == "raw" else partial(build_table, layer),
                names,
            )
            records |= {
                f"{layer}/{name}": record for name, record in zip(names, results)
            }
        counts = [
            (*table.split("/"), record["row_count"], record["run_no"] == run_no)
            for table, record in records.items()
        ]
        finished_runs[run_no].publish_json({"tables": counts})
        return summary_frame(
            self.spark,
            counts,
            "layer string, table_name string, row_count bigint, refreshed boolean",
        )

    def _land(self, run_no: int, source: Source, rows: DataFrame | None) -> dict:
        """Ingest `rows` unless this run already ingested identical data. The version also reflects streaming appends."""
        commit_log = CommitLog(self._runs / "tables" / "raw" / source.name)
        last_commit = commit_log.latest() or {"run_no": None}
        status = "kept"
        if rows is not None and not (
            last_commit["run_no"] == run_no and self.raw.holds(source, rows)
        ):
            commit_log.add(None)
            self.raw.land(source, rows)
            last_commit, status = {"run_no": run_no}, "done"
            commit_log.add(last_commit)
        row_count, storage_version = self.raw.state(source)
        return last_commit | {
            "status": status,
            "row_count": row_count,
            "version": f"{commit_log.last()}/{storage_version}",
        }

    def _build(
        self,
        run_no: int,
        table: str,
        transform: Callable[[], DataFrame],
        built_from: list[str],
        force: bool,
    ) -> dict:
        commit_log = CommitLog(self._runs / "tables" / table)
        location = Location(self.spark, self.location) / table
        last_commit = commit_log.latest()
        if (
            last_commit
            and last_commit["built_from"] == built_from
            and location.exists()
            and not force
        ):
            return last_commit | {"status": "kept"}
        # Mark the table as incomplete until the next commit.
        commit_log.add(None)
        row_count = store_table(transform(), location.path).count()
        record = {
            "run_no": run_no,
            "row_count": row_count,
            "version": uuid.uuid4().hex,
            "built_from": built_from,
        }
        commit_log.add(record)
        return record | {"status": "done"}

    def _stage(self, source: Source) -> DataFrame:
        staged = source.stage_with_rejects(
            self.raw.read(source), f"{self.location}/rejected/{source.name}"
        )
        return (
            with_session_ids(staged).select(*staged.columns, "session_id")
            if source is LOGS
            else staged
        )

    def _derive(
        self, transform: Callable[..., DataFrame], dependencies: Sequence[str]
    ) -> DataFrame:
        return transform(*map(self.read, dependencies))

    @contextmanager
    def _reported(self, run_no: int, table: str) -> Iterator[dict[str, Any]]:
        """Yield a table's status record for this run and publish it whether the block succeeds or fails."""
        record = {"status": "failed", "started": datetime.now(timezone.utc).isoformat()}
        try:
            yield record
        except Exception as error:
            record["error"] = str(error)
            raise
        finally:
            (
                self._runs
                / f"run-{run_no}"
                / f"{table}.{record['status']}-{uuid.uuid4().hex}.json"
            ).publish_json(record)

"""Simulate a crash during a crawl to see which requests are repeated after a restart."""

from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, zeroifnull

from siltworks.operators.frames import union_all
from siltworks.plans.catalog.crawl import CatalogApi, crawl
from siltworks.plans.catalog.model import DIMENSIONS
from siltworks.plans.catalog.stores import ModelStore
from siltworks.sources.rest import Service

_CHUNKS = 10


class _SimulatedCrash(Exception):
    """Raised to interrupt a crawl during the simulation."""


@dataclass
class _FaultInjectingService:
    """A service wrapper that logs requested URLs to `journal` and crashes once it has received `stop_at` URLs."""

    service: Service
    journal: str
    chunk: float
    stop_at: int | None = None
    received: int = 0

    def fetch(self, urls: DataFrame) -> DataFrame:
        if self.stop_at != 0:
            urls.select("url").write.parquet(self.journal, mode="append")
            self.received += urls.count()
        if self.stop_at is not None and self.received >= self.stop_at:
            raise _SimulatedCrash
        return self.service.fetch(urls)


def simulate_crash_recovery(
    listings: DataFrame, api: CatalogApi, store: ModelStore, work_folder: str
) -> DataFrame:
    """Crash a crawl once half its documents are requested, losing in-flight responses, then rerun it.

    Returns each `url` with whether it was fetched successfully (`answered`), the `entity_id` loaded from it,
    that entity's `stored_rows`, and whether it was requested in the `first_run` and in the `second_run`.
    """
    url_count = (
        api.pager.scan(listings).entries.select("url").dropna().distinct().count()
    )
    log_path = f"{work_folder}/requests"
    crashing_service = _FaultInjectingService(
        api.documents,
        f"{log_path}/run=1",
        max(1, url_count // _CHUNKS),
        stop_at=url_count // 2,
    )
    with suppress(_SimulatedCrash):
        crawl(listings, replace(api, documents=crashing_service), store, work_folder)
    healthy_service = _FaultInjectingService(
        api.documents, f"{log_path}/run=2", api.documents.chunk
    )
    entries = crawl(
        listings, replace(api, documents=healthy_service), store, work_folder
    ).entries.dropna(subset=["url"])

    url_outcomes = entries.groupBy("url").agg(
        bool_or(col("outcome") != "failed").alias("answered"),
        F.max(when(col("outcome") == "loaded", col("entity_id"))).alias("loaded_id"),
    )
    child_tables = ["stats", *(dimension.bridge for dimension in DIMENSIONS.values())]
    child_dfs = [store.read(table).select("entity_id") for table in child_tables]
    row_counts = (
        union_all([store.read("entity").select("id").toDF("entity_id"), *child_dfs])
        .groupBy("entity_id")
        .count()
    )
    requests = listings.sparkSession.read.schema("url string, run int").parquet(
        log_path
    )
    run_flags = [
        bool_or(col("run") == run).alias(name)
        for run, name in ((1, "first_run"), (2, "second_run"))
    ]
    runs_by_url = requests.groupBy("url").agg(*run_flags)
    return (
        url_outcomes.join(runs_by_url, "url")
        .join(row_counts, col("loaded_id") == col("entity_id"), "left")
        .select(
            "url",
            "answered",
            "entity_id",
            zeroifnull("count").alias("stored_rows"),
            "first_run",
            "second_run",
        )
    )

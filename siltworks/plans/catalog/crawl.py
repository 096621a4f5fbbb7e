"""End-to-end ingestion: paginate listings, fetch documents and species, and load them."""

import uuid
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.plans.catalog.documents import ENTITY_SCHEMA, drop_valid_bodies
from siltworks.plans.catalog.load import load_documents
from siltworks.plans.catalog.stores import ModelStore
from siltworks.sources.files import Location
from siltworks.sources.rest import (
    HttpService,
    CachingService,
    ListingScan,
    RecordedService,
    RequestSettings,
    Service,
    explode_failed_attempts,
    build_page_url,
    scan_listings,
)
from siltworks.sources.tables import read_payloads, read_table, store_table

DEFAULT_PAGE_SIZE = 100
ENTRY_KEYS = ["listing", "page_offset", "position"]

# Prefetching nonexistent pages from a recording is almost free, unlike a second batch of requests.
_RECORDED_PAGES_AHEAD = 64


@dataclass(frozen=True)
class Pager:
    """A service that serves listing pages, with its pagination settings."""

    service: Service
    page_size: int = DEFAULT_PAGE_SIZE
    pages_ahead: int = 1

    @classmethod
    def recorded(
        cls,
        pages: DataFrame,
        settings: RequestSettings = RequestSettings(),
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> "Pager":
        """Create a pager that replays recorded attempts, looked up by `listing` and `page_offset`."""
        recordings = pages.withColumn(
            "url", build_page_url(col("listing"), col("page_offset"), page_size)
        )
        return cls(
            RecordedService(recordings, settings), page_size, _RECORDED_PAGES_AHEAD
        )

    def scan(self, listings: DataFrame) -> ListingScan:
        """Page through every collection in the `listing` column."""
        return scan_listings(listings, self.service, self.page_size, self.pages_ahead)


@dataclass(frozen=True)
class CatalogApi:
    """The services a crawl uses to fetch listing pages, documents and species."""

    pager: Pager
    documents: Service
    species: Service

    @classmethod
    def live(
        cls,
        settings: RequestSettings = RequestSettings(),
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> "CatalogApi":
        """Create a client that sends all requests over HTTP."""
        service = HttpService(settings)
        return cls(Pager(service, page_size), service, service)

    @classmethod
    def recorded(
        cls,
        spark: SparkSession,
        folder: str,
        settings: RequestSettings = RequestSettings(),
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> "CatalogApi":
        """Create a client that replays the `api_pages`, `api_entities` and `api_species` tables in `folder`."""
        return cls(
            Pager.recorded(read_table(spark, folder, "api_pages"), settings, page_size),
            RecordedService(read_payloads(spark, folder, "api_entities"), settings),
            RecordedService(read_payloads(spark, folder, "api_species"), settings),
        )


@dataclass(frozen=True)
class CrawlResult:
    """The result of a crawl: entries with their outcomes, aborted listings, failed attempts and outcome counts."""

    entries: DataFrame
    aborted: DataFrame
    failures: DataFrame
    counts: Counter

    @property
    def processed(self) -> int:
        """The number of entries that were loaded, or skipped because they already existed."""
        return self.counts["loaded"] + self.counts["skipped"]


@dataclass(frozen=True)
class _CachingService(CachingService):
    """A caching service that also tracks the responses it returns in `given`."""

    given: list[DataFrame] = field(default_factory=list)

    def fetch(self, urls: DataFrame) -> DataFrame:
        self.given.append(super().fetch(urls))
        return self.given[-1]


def fetch_entry_urls(
    entries: DataFrame, service: Service, cache_path: str
) -> DataFrame:
    """Fetch each distinct URL in `entries` once, caching the responses at `cache_path`."""
    return CachingService(service, cache_path).fetch(
        entries.select("url").dropna().distinct()
    )


def crawl(
    listings: DataFrame, api: CatalogApi, store: ModelStore, work_folder: str
) -> CrawlResult:
    """Load every entry of the collections in the `listing` column into `store`.

    An entry is `failed` if it has no successful response, and otherwise `skipped`, `rejected` or `loaded`;
    no entry blocks the others. Responses are cached under `raw` in `work_folder`, so a rerun requests only
    listing pages and URLs not yet fetched successfully. Each run writes its entries, rejected documents,
    aborted listings and failed attempts under `runs`.
    """
    spark = listings.sparkSession
    run_path = f"{work_folder}/runs/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    scan = api.pager.scan(listings)
    aborted = store_table(scan.aborted, f"{run_path}/aborted")
    entries = scan.entries.select(*ENTRY_KEYS, "url")
    responses = fetch_entry_urls(entries, api.documents, f"{work_folder}/raw/documents")
    successful_responses = responses.select("url", "body").dropna()

    # Force a sort-merge join to avoid a broadcast: documents are far larger than the file sizes the planner sees.
    parsed = drop_valid_bodies(ENTITY_SCHEMA.parse(successful_responses, "body")).hint(
        "merge"
    )
    documents = lookup_join(entries, parsed, ["url"], "inner").withColumn(
        "arrival", struct(*ENTRY_KEYS)
    )
    species_service = _CachingService(api.species, f"{work_folder}/raw/species")
    outcomes = load_documents(
        documents, store, species_service, rejects=f"{run_path}/rejected"
    )

    generations = store.read("entity").select(
        col("id").alias("entity_id"), lit("loaded").alias("outcome"), "generation"
    )
    failed_entries = entries.join(outcomes, ENTRY_KEYS, "left_anti").withColumn(
        "outcome", lit("failed")
    )
    all_outcomes = union_all(
        [lookup_join(outcomes, generations, ["entity_id", "outcome"]), failed_entries]
    )
    entry_log = store_table(
        all_outcomes.select(*ENTRY_KEYS, "url", "entity_id", "outcome", "generation"),
        f"{run_path}/entries",
    )

    failed_attempts = [
        scan.failures.select(lit("page").alias("kind"), "*").withColumnRenamed(
            "listing", "address"
        )
    ]
    for kind, batches in (
        ("document", [responses]),
        ("species", species_service.given),
    ):
        failed_attempts += [
            explode_failed_attempts(
                batch, lit(kind).alias("kind"), col("url").alias("address")
            )
            for batch in batches
        ]
    failures = store_table(union_all(failed_attempts), f"{run_path}/failures")

    result = CrawlResult(
        entry_log,
        aborted,
        failures,
        Counter(dict(entry_log.groupBy("outcome").count().collect())),
    )
    Location(spark, f"{run_path}/summary.json").publish_json(
        {**result.counts, "processed": result.processed}
    )
    return result

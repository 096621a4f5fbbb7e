"""Catalog jobs that run on a directory of recorded API responses (`api_pages`, `api_entities`, `api_species`).

Jobs that write output use a new scratch directory. To set the output path, call the underlying
function or use the CLI.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from siltworks.operators.frames import summary_frame, union_all
from siltworks.plans.catalog import reports, upkeep
from siltworks.plans.catalog.crawl import (
    CatalogApi,
    CrawlResult,
    Pager,
    crawl,
    fetch_entry_urls,
)
from siltworks.plans.catalog.documents import (
    ROOT_COLUMNS,
    SECTIONS,
    drop_valid_bodies,
    get_first_valid_documents,
    parse_responses,
    fetch_species_generations,
)
from siltworks.plans.catalog.drill import simulate_crash_recovery
from siltworks.plans.catalog.model import DIMENSIONS, SPECS, TABLES
from siltworks.plans.catalog.reports import DocumentCatalog
from siltworks.scratch import pin, create_scratch_folder
from siltworks.sources.jdbc import configured_or_embedded
from siltworks.sources.rest import ListingScan, RecordedService
from siltworks.sources.tables import read_payloads, read_table, store_table

logger = logging.getLogger(__name__)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, data_dir, "api_entities")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(_read_responses(spark, data_dir))


def _species(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(read_payloads(spark, data_dir, "api_species"))


def _scan_recorded_listings(spark: SparkSession, data_dir: str) -> ListingScan:
    pages = read_table(spark, data_dir, "api_pages")
    return Pager.recorded(pages).scan(pages)


def _build_catalog(
    spark: SparkSession,
    data_dir: str,
    sections: Sequence[str],
    generations: bool = False,
) -> DocumentCatalog:
    return DocumentCatalog(
        _read_documents(spark, data_dir),
        sections,
        _species(spark, data_dir) if generations else None,
    )


def _read_initial_and_full_documents(
    spark: SparkSession, data_dir: str, first_end: date
) -> tuple[DataFrame, DataFrame]:
    """Return the documents ingested before `first_end`, and all documents."""
    documents = pin(drop_valid_bodies(_read_documents(spark, data_dir)))
    return documents.filter(col("ingest_date") < first_end), documents


def rest_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all paginated listings, and write out the listings aborted by a failed page."""
    scan = _scan_recorded_listings(spark, data_dir)
    aborted_path = f"{create_scratch_folder(spark, 'crawl')}/aborted"
    if not store_table(scan.aborted, aborted_path).isEmpty():
        logger.warning(
            "Some listings were aborted; their failing offsets are in %s", aborted_path
        )
    return scan.entries


def aborted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose pagination was aborted, each with the offset of the failed page."""
    return _scan_recorded_listings(spark, data_dir).aborted


def rest_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store the document at each listed URL, and report the number of attempts per URL."""
    service = RecordedService(_read_responses(spark, data_dir))
    responses = fetch_entry_urls(
        _scan_recorded_listings(spark, data_dir).entries,
        service,
        f"{create_scratch_folder(spark, 'crawl')}/documents",
    )
    wait_seconds = service.settings.waited(col("attempts")).cast("int")
    return responses.select(
        "url",
        "attempts",
        "status",
        "response_id",
        length("body").alias("body_chars"),
        wait_seconds.alias("wait_seconds"),
    )


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each successful response into a typed nested row, without validating it."""
    return _read_documents(spark, data_dir).select(
        "response_id", "corrupt", *ROOT_COLUMNS, "types", "abilities", "stats", "moves"
    )


def species_generation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the generation of every species referenced by a loaded entity."""
    entity_counts = pin(
        get_first_valid_documents(_read_documents(spark, data_dir), [])
        .groupBy("species_url")
        .agg(count("*").alias("entities"))
    )
    return fetch_species_generations(entity_counts, _species(spark, data_dir)).join(
        entity_counts, "species_url"
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of error responses and of loaded, skipped and rejected documents."""
    return upkeep.compute_load_metrics(_read_responses(spark, data_dir))


def document_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entities changed at the source after they were loaded, and in which section."""
    return upkeep.find_changed_sections(_read_responses(spark, data_dir))


def model_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constraint violations that loading without validation would cause."""
    return upkeep.count_constraint_violations(_read_documents(spark, data_dir))


def entity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every entity with its generation and measures."""
    return reports.entity_overview(
        _build_catalog(spark, data_dir, [], generations=True)
    )


def entity_types_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity with its types."""
    return reports.entity_types(_build_catalog(spark, data_dir, ["types"]))


def entity_abilities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity with its abilities."""
    return reports.entity_abilities(_build_catalog(spark, data_dir, ["abilities"]))


def entity_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity with its base stats."""
    return reports.entity_stats(_build_catalog(spark, data_dir, ["stats"]))


def top_entities_by_hp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten entities with the highest base hp."""
    return reports.top_by_stat(
        _build_catalog(spark, data_dir, ["stats"], generations=True)
    )


def count_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of entities per generation."""
    return reports.count_by_generation(
        _build_catalog(spark, data_dir, [], generations=True)
    )


def type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many entities have each type."""
    return reports.type_frequency(_build_catalog(spark, data_dir, ["types"]))


def distinct_moves_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of distinct moves per learn method."""
    return reports.distinct_moves_by_method(_build_catalog(spark, data_dir, ["moves"]))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each table in the model."""
    return reports.table_row_counts(_build_catalog(spark, data_dir, SECTIONS))


def top_entities_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three entities by stat total for each type and generation."""
    return reports.strongest_per_type(
        _build_catalog(spark, data_dir, SECTIONS, generations=True)
    )

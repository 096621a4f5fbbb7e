"""Catalog reports, built from the stored model or directly from documents."""

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    sort_array,
)

from siltworks.operators.keyed import top_n_per_key
from siltworks.operators.quality import count_rows
from siltworks.plans.catalog.documents import (
    ROOT_COLUMNS,
    SECTIONS,
    explode_move_details,
    get_first_valid_documents,
    explode_section,
    with_generation,
)
from siltworks.plans.catalog.model import DIMENSIONS
from siltworks.plans.catalog.stores import ModelStore, read_all
from siltworks.scratch import pin
from siltworks.sources.csv_files import export_reports
from siltworks.sources.rest import Service


class Catalog(Protocol):
    """Reporting interface to the model, with surrogate keys resolved to names."""

    def entities(self, among: DataFrame | None = None) -> DataFrame:
        """Return the rows of the `entity` table, optionally filtered to those whose `id` is in `among`."""

    def children(self, section: str) -> DataFrame:
        """Return the rows of `types`, `abilities`, `moves` or `stats` with `entity_id` and `name`."""

    def named_children(self, section: str) -> DataFrame:
        """Return the `children` with their `entity_name`."""

    def names(self, dimension: str) -> DataFrame:
        """Return the distinct `name` values of `types`, `abilities` or `moves`."""


class StoredCatalog:
    """Catalog backed by the tables in a `ModelStore`."""

    def __init__(self, store: ModelStore):
        self._tables = read_all(store)

    def entities(self, among: DataFrame | None = None) -> DataFrame:
        return _filter_entities(self._tables["entity"], among)

    def children(self, section: str) -> DataFrame:
        if section not in DIMENSIONS:
            return self._tables[section].withColumnRenamed("stat_name", "name")
        bridge, id_column = DIMENSIONS[section]
        return self._tables[bridge].join(
            self._tables[section].select(col("id").alias(id_column), "name"), id_column
        )

    def named_children(self, section: str) -> DataFrame:
        entity_names = (
            self._tables["entity"].select("id", "name").toDF("entity_id", "entity_name")
        )
        return self.children(section).join(entity_names, "entity_id")

    def names(self, dimension: str) -> DataFrame:
        return self._tables[dimension].select("name")


class DocumentCatalog:
    """Catalog backed by documents, equivalent to the result of their initial load. Only `sections` are kept.

    Reports using `named_children` scan the documents once. Others may scan them repeatedly, so the
    remaining methods materialize them first.
    """

    def __init__(
        self,
        documents: DataFrame,
        sections: Sequence[str] = SECTIONS,
        species: Service | None = None,
    ):
        self._first_valid = get_first_valid_documents(documents, sections)
        self._species = species

    @cached_property
    def _loaded(self) -> DataFrame:
        return pin(self._first_valid)

    def entities(self, among: DataFrame | None = None) -> DataFrame:
        return with_generation(
            _filter_entities(self._loaded.select(*ROOT_COLUMNS), among), self._species
        ).drop("species_url")

    def children(self, section: str) -> DataFrame:
        child_rows = explode_section(self._loaded, section)
        return explode_move_details(child_rows) if section == "moves" else child_rows

    def named_children(self, section: str) -> DataFrame:
        child_rows = explode_section(
            self._first_valid, section, col("name").alias("entity_name")
        )
        return explode_move_details(child_rows) if section == "moves" else child_rows

    def names(self, dimension: str) -> DataFrame:
        return self._loaded.select(
            explode(f"{dimension}.name").alias("name")
        ).distinct()


def _filter_entities(entities: DataFrame, entity_ids: DataFrame | None) -> DataFrame:
    return (
        entities if entity_ids is None else entities.join(entity_ids, "id", "left_semi")
    )


def _get_children_with_entity_name(
    catalog: Catalog, section: str, name_column: str, columns: Sequence[str]
) -> DataFrame:
    children = catalog.named_children(section).select(
        "entity_id", "entity_name", "name", *columns
    )
    return children.toDF("id", "name", name_column, *columns)


def entity_overview(catalog: Catalog) -> DataFrame:
    """Return every entity with its generation, height in decimetres and weight in hectograms."""
    with_units = catalog.entities().withColumnsRenamed(
        {"height": "height_dm", "weight": "weight_hg"}
    )
    return with_units.select(
        "id", "name", "generation", "height_dm", "weight_hg", "base_experience"
    )


def entity_types(catalog: Catalog) -> DataFrame:
    """Return each entity with its types. Slot 1 is the primary type."""
    return _get_children_with_entity_name(catalog, "types", "type_name", ["slot"])


def entity_abilities(catalog: Catalog) -> DataFrame:
    """Return each entity with its abilities and whether they are hidden."""
    return _get_children_with_entity_name(
        catalog, "abilities", "ability_name", ["is_hidden", "slot"]
    )


def entity_stats(catalog: Catalog) -> DataFrame:
    """Return each entity's base stats, one per row."""
    return _get_children_with_entity_name(
        catalog, "stats", "stat_name", ["base_stat", "effort"]
    )


def top_by_stat(catalog: Catalog, stat: str = "hp", k: int = 10) -> DataFrame:
    """Return the top `k` entities by `stat`, with its value in a column named after the stat."""
    stat_values = (
        catalog.children("stats")
        .filter(col("name") == stat)
        .select(col("entity_id").alias("id"), "base_stat")
    )
    sort_order = [desc("base_stat"), "id"]
    top_values = pin(stat_values.orderBy(*sort_order).limit(k))
    top_entities = catalog.entities(among=top_values).join(top_values, "id")
    return (
        top_entities.orderBy(*sort_order)
        .limit(k)
        .select("id", "name", "generation", col("base_stat").alias(stat))
    )


def count_by_generation(catalog: Catalog) -> DataFrame:
    """Return the number of entities per generation."""
    return (
        catalog.entities().groupBy("generation").agg(count("*").alias("total_entities"))
    )


def type_frequency(catalog: Catalog) -> DataFrame:
    """Return the number of entities that have each type, in any slot."""
    return (
        catalog.children("types")
        .groupBy(col("name").alias("type_name"))
        .agg(count("*").alias("total_entities"))
    )


def distinct_moves_by_method(catalog: Catalog) -> DataFrame:
    """Return the number of distinct moves per learn method."""
    return (
        catalog.children("moves")
        .groupBy("learn_method")
        .agg(count_distinct("name").alias("total_moves"))
    )


def table_row_counts(catalog: Catalog) -> DataFrame:
    """Return the row count of each of the eight tables."""
    tables = {"entity": catalog.entities(), "stats": catalog.children("stats")}
    for dimension, bridge_spec in DIMENSIONS.items():
        tables |= {
            dimension: catalog.names(dimension),
            bridge_spec.bridge: catalog.children(dimension),
        }
    return count_rows(tables)


def strongest_per_type(catalog: Catalog, k: int = 3) -> DataFrame:
    """Return the top `k` entities by stat total for each type and generation.

    Each row includes the entity's `|`-delimited abilities and its number of distinct moves.
    """

    def select_children(section: str, *columns: str) -> DataFrame:
        return catalog.children(section).select(
            col("entity_id").alias("id"), col("name").alias("member"), *columns
        )

    stat_totals = (
        select_children("stats", "base_stat")
        .groupBy("id")
        .agg(F.sum("base_stat").alias("stat_total"))
    )
    candidates = (
        catalog.entities()
        .select("id", "name", "generation")
        .join(stat_totals, "id")
        .join(select_children("types"), "id")
    )
    candidates = candidates.withColumnRenamed("member", "type_name")
    top_entities = pin(
        top_n_per_key(
            candidates,
            ["type_name", "generation"],
            [desc("stat_total"), "id"],
            k,
            "place",
        )
    )

    def get_top_entity_children(section: str) -> DataFrame:
        return select_children(section).join(top_entities, "id", "left_semi").distinct()

    ability_names = array_join(sort_array(collect_list("member")), "|")
    return (
        top_entities.join(
            get_top_entity_children("abilities")
            .groupBy("id")
            .agg(ability_names.alias("abilities")),
            "id",
            "left",
        )
        .join(
            get_top_entity_children("moves")
            .groupBy("id")
            .agg(count("*").alias("distinct_moves")),
            "id",
            "left",
        )
        .fillna({"abilities": "", "distinct_moves": 0})
        .select(
            "type_name",
            "generation",
            "place",
            "id",
            "name",
            "stat_total",
            "abilities",
            "distinct_moves",
        )
    )


def standard_reports(catalog: Catalog) -> dict[str, DataFrame]:
    """Return the nine standard reports keyed by name, each sorted for export."""
    slot_order = ["id", asc_nulls_last("slot")]
    return {
        "entity_overview": entity_overview(catalog).orderBy("id"),
        "entity_types_report": entity_types(catalog).orderBy(*slot_order, "type_name"),
        "entity_abilities_report": entity_abilities(catalog).orderBy(
            *slot_order, "ability_name"
        ),
        "entity_stats_report": entity_stats(catalog).orderBy("id", "stat_name"),
        "top_entities_by_hp": top_by_stat(catalog),
        "count_by_generation": count_by_generation(catalog).orderBy(
            asc_nulls_last("generation")
        ),
        "type_frequency": type_frequency(catalog).orderBy(
            desc("total_entities"), "type_name"
        ),
        "distinct_moves_by_method": distinct_moves_by_method(catalog).orderBy(
            desc("total_moves"), asc_nulls_last("learn_method")
        ),
        "table_row_counts": table_row_counts(catalog).orderBy("table_name"),
    }


def export_standard_reports(store: ModelStore, output_dir: str) -> dict[str, int]:
    """Write each standard report as CSV to `output_dir`, overwriting existing output, and return its row count."""
    catalog = StoredCatalog(store)
    return export_reports(
        catalog.entities().sparkSession, standard_reports(catalog), output_dir
    )

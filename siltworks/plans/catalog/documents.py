"""Schema, validation and deduplication of entity documents.

A documents DataFrame has the columns of `ENTITY_SCHEMA` plus `arrival`, a unique struct that serves
as the sort key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from siltworks.functions.json_values import VARIANT_LEAF_TYPE, as_text
from siltworks.operators.documents import DocumentSchema, Field, ArrayField, Presence
from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import first_per_key
from siltworks.operators.payloads import with_parsed_json
from siltworks.plans.catalog.model import LONG_TEXT_LENGTH, SHORT_TEXT_LENGTH
from siltworks.sources.rest import Service

UNKNOWN_GENERATION = "unknown"

_SLOT_FIELD = Field("slot", "slot", "int", Presence.MAY_BE_NULL)
_ROOT_FIELDS = [
    Field("id", "id", "bigint"),
    Field("name", "name", "string", max_length=LONG_TEXT_LENGTH),
    Field("base_experience", "base_experience", "int", Presence.MAY_BE_ABSENT_OR_NULL),
    Field("height", "height", "int", Presence.MAY_BE_ABSENT_OR_NULL),
    Field("weight", "weight", "int", Presence.MAY_BE_ABSENT_OR_NULL),
    Field("species_url", "species.url", "string", Presence.MAY_BE_NULL),
]
_MOVE_DETAIL_FIELDS = [
    Field(
        "learn_method",
        "move_learn_method.name",
        "string",
        Presence.MAY_BE_NULL,
        SHORT_TEXT_LENGTH,
    ),
    Field("level_learned_at", "level_learned_at", "int", Presence.MAY_BE_NULL),
    Field(
        "version_group",
        "version_group.name",
        "string",
        Presence.MAY_BE_NULL,
        LONG_TEXT_LENGTH,
    ),
]
_SECTION_FIELDS = {
    "types": [
        Field("name", "type.name", "string", max_length=SHORT_TEXT_LENGTH),
        _SLOT_FIELD,
    ],
    "abilities": [
        Field("name", "ability.name", "string", max_length=LONG_TEXT_LENGTH),
        Field("is_hidden", "is_hidden", "boolean"),
        _SLOT_FIELD,
    ],
    "moves": [
        Field("name", "move.name", "string", max_length=LONG_TEXT_LENGTH),
        ArrayField("details", "version_group_details", _MOVE_DETAIL_FIELDS),
    ],
    "stats": [
        Field("name", "stat.name", "string", max_length=SHORT_TEXT_LENGTH),
        Field("base_stat", "base_stat", "int"),
        Field("effort", "effort", "int"),
    ],
}

ENTITY_SCHEMA = DocumentSchema(
    {"root": _ROOT_FIELDS}
    | {
        name: [ArrayField(name, name, fields)]
        for name, fields in _SECTION_FIELDS.items()
    }
)
ROOT_COLUMNS = [field.name for field in _ROOT_FIELDS]
SECTIONS = tuple(_SECTION_FIELDS)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse raw responses with status 200 into documents, using ingest date and response id as `arrival`."""
    successful = responses.filter(col("status") == 200).withColumn(
        "arrival", struct("ingest_date", "response_id")
    )
    return ENTITY_SCHEMA.parse(successful, "body")


def drop_valid_bodies(documents: DataFrame) -> DataFrame:
    """Null out `body` for valid documents to make pinning much cheaper. Only quarantined documents need it."""
    return documents.withColumn("body", when(isnotnull("reason"), col("body")))


def get_first_valid_documents(
    documents: DataFrame, sections: Sequence[str] = SECTIONS
) -> DataFrame:
    """Return the first valid document for each id, with its root columns and only the given `sections`."""
    valid = documents.filter(isnull("reason")).select(
        "arrival", *ROOT_COLUMNS, *sections
    )
    return first_per_key(valid, ["id"], ["arrival"])


def with_outcomes(
    documents: DataFrame, stored_entities: DataFrame | None = None
) -> DataFrame:
    """Add the `outcome` each document would have if the documents were loaded in arrival order.

    A document is `skipped`, valid or not, if its id is already stored or an earlier document loads it.
    Otherwise it is `rejected` if invalid and `loaded` if valid. `documents` is read twice, so pin it.
    """
    candidates = documents.filter(isnull("reason")).select(
        "id", "arrival", lit(False).alias("stored")
    )
    if stored_entities is not None:
        candidates = union_all(
            [candidates, stored_entities.select("id", lit(True).alias("stored"))]
        )
    id_status = candidates.groupBy("id").agg(
        F.min("arrival").alias("first_valid"), bool_or("stored").alias("stored")
    )
    outcome = (
        when(col("stored") | (col("first_valid") < col("arrival")), "skipped")
        .when(isnotnull("reason"), "rejected")
        .otherwise("loaded")
    )
    return (
        lookup_join(documents, id_status, ["id"])
        .withColumn("outcome", outcome)
        .drop("first_valid", "stored")
    )


def deduplicate_by_name(elements: Column) -> Column:
    """Keep the first element per `name` in an array of structs, without a shuffle. Output order is not guaranteed."""

    def with_index(item: Column, index: Column) -> Column:
        return struct(
            item["name"].alias("name"), index.alias("place"), item.alias("item")
        )

    def drop_adjacent_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["name"].eqNullSafe(
                get(entries, index - 1)["name"]
            ),
        )

    # The single-element array binds the sorted array to a lambda variable, so the sort runs only once.
    deduplicated = transform(
        array(sort_array(transform(elements, with_index))), drop_adjacent_duplicates
    )[0]["item"]
    has_duplicates = array_size(array_distinct(elements["name"])) < array_size(elements)
    return when(has_duplicates, deduplicated).otherwise(elements)


def explode_section(
    documents: DataFrame, section: str, *extra_columns: Column
) -> DataFrame:
    """Explode one section into rows of `entity_id`, `extra_columns`, `name` and the section's other fields.

    Elements are deduplicated by name, keeping the first. The exception is `moves`, which keeps every
    element along with its `position` and `details`.
    """
    entity_id = col("id").alias("entity_id")
    if section == "moves":
        moves = documents.select(
            entity_id, *extra_columns, posexplode(section).alias("position", "move")
        )
        return moves.select("*", "move.*").drop("move")
    return documents.select(
        entity_id, *extra_columns, inline(deduplicate_by_name(col(section)))
    )


def explode_move_details(moves: DataFrame) -> DataFrame:
    """Explode the `details` of move rows, keeping duplicates.

    Each row's `id` is built from the entity id and its position in the document, so it is unique and stable on retries.
    """
    details = moves.select(
        "*", posexplode("details").alias("detail_position", "detail")
    )
    row_id = concat_ws(":", "entity_id", "position", "detail_position")
    return details.select(
        row_id.alias("id"), *moves.drop("position", "details").columns, "detail.*"
    )


def fetch_species_generations(urls: DataFrame, species_service: Service) -> DataFrame:
    """Fetch each distinct `species_url` once and return it with `answered` and `generation`.

    The generation is null only for an explicit JSON null. A failure or missing value gives `unknown`.
    """
    responses = species_service.fetch(
        urls.select(col("species_url").alias("url")).dropna().distinct()
    )
    name = col("json.generation.name")
    generation = when(
        ~is_variant_null(name), coalesce(as_text(name), lit(UNKNOWN_GENERATION))
    )
    return with_parsed_json(
        responses, col("body"), {"generation.name": VARIANT_LEAF_TYPE}
    ).select(
        col("url").alias("species_url"),
        isnotnull("body").alias("answered"),
        generation.alias("generation"),
    )


def with_generation(documents: DataFrame, species_service: Service | None) -> DataFrame:
    """Add each document's `generation`, which is `unknown` if `species_url` is null or no service is given."""
    if species_service is None:
        return documents.withColumn("generation", lit(UNKNOWN_GENERATION))
    generations = fetch_species_generations(documents, species_service).drop("answered")
    generation = when(isnull("species_url"), UNKNOWN_GENERATION).otherwise(
        col("generation")
    )
    return lookup_join(documents, generations, ["species_url"]).withColumn(
        "generation", generation
    )

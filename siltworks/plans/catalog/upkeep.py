"""Catalog maintenance: load metrics, change detection, constraint checks and cascading deletes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    flatten,
    inline,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import first_per_key
from siltworks.operators.quality import count_rows, flag_issues
from siltworks.operators.relational import TableSpec, cascade_delete, check_constraints
from siltworks.plans.catalog.documents import (
    ROOT_COLUMNS,
    SECTIONS,
    deduplicate_by_name,
    parse_responses,
    with_outcomes,
)
from siltworks.plans.catalog.model import DIMENSIONS, SPECS, TABLES
from siltworks.plans.catalog.stores import ModelStore, read_all
from siltworks.scratch import pin

OUTCOMES = ("loaded", "skipped", "rejected")

_NAMED_TABLES = ("entity", *DIMENSIONS)


def compute_load_metrics(responses: DataFrame) -> DataFrame:
    """Return the number of error, loaded, skipped and rejected responses per ingest date."""
    documents = pin(
        parse_responses(responses).select("ingest_date", "arrival", "id", "reason")
    )
    errors = responses.filter(~col("status").eqNullSafe(200)).select("ingest_date")
    daily_counts = (
        union_all([with_outcomes(documents).select("ingest_date", "outcome"), errors])
        .groupBy("ingest_date")
        .agg(
            count("*").alias("responses"),
            count_if(isnull("outcome")).alias("error_responses"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    stored_total = F.sum("loaded").over(Window.orderBy("ingest_date"))
    return daily_counts.withColumns(
        {"processed": col("loaded") + col("skipped"), "stored_total": stored_total}
    )


def _hash_sections() -> Column:
    """Hash each section as the model would store it, so comparisons avoid shuffling full documents."""

    def with_move_name(move: Column) -> Column:
        return transform(
            move["details"],
            lambda detail: struct(move["name"].alias("move"), detail.alias("detail")),
        )

    moves_with_details = F.filter("moves", lambda move: move["details"].isNotNull())
    section_arrays = {
        section: deduplicate_by_name(col(section)) for section in SECTIONS
    }
    section_arrays["moves"] = flatten(transform(moves_with_details, with_move_name))
    section_json = {"root": to_json(struct(*ROOT_COLUMNS))}
    section_json |= {
        section: coalesce(to_json(sort_array(items)), lit("[]"))
        for section, items in section_arrays.items()
    }
    return struct(
        *(
            unhex(sha2(content, 256)).alias(section)
            for section, content in section_json.items()
        )
    )


def find_changed_sections(responses: DataFrame) -> DataFrame:
    """Return the sections in which a valid but skipped document differs from the one that was loaded."""
    valid_documents = parse_responses(responses).filter(isnull("reason"))
    section_hashes = pin(
        valid_documents.select(
            col("id").alias("entity_id"),
            "arrival",
            "response_id",
            _hash_sections().alias("now"),
        )
    )
    loaded_hashes = first_per_key(section_hashes, ["entity_id"], ["arrival"]).select(
        "entity_id",
        col("response_id").alias("loaded_response_id"),
        col("now").alias("then"),
    )
    change_conditions = {
        section: col("now")[section] != col("then")[section]
        for section in ("root", *SECTIONS)
    }
    id_columns = ["response_id", "entity_id", "loaded_response_id"]
    changes = flag_issues(
        lookup_join(section_hashes, loaded_hashes, ["entity_id"], "inner"),
        change_conditions,
        id_columns,
    )
    return changes.select(
        "response_id", col("issue").alias("section"), "entity_id", "loaded_response_id"
    )


def _natural_key_bridge_spec(dimension: str) -> TableSpec:
    """Return the bridge table spec with the dimension's natural key (`name`) and no surrogate keys."""
    bridge, id_column = DIMENSIONS[dimension]
    spec = SPECS[bridge]
    name_column = next(
        column for column in SPECS[dimension].columns if column.name == "name"
    )
    return replace(
        spec,
        columns=[
            name_column if column.name == id_column else column
            for column in spec.columns
            if column.name != "id"
        ],
        primary_key=[
            "name" if key == id_column else key
            for key in spec.primary_key
            if key != "id"
        ],
    )


def count_constraint_violations(documents: DataFrame) -> DataFrame:
    """Count the constraint violations that loading every parseable document without validation would cause."""
    parseable_documents = pin(
        documents.filter(~col("corrupt")).select("id", "name", "reason", *SECTIONS)
    )

    def flatten_section(section: str) -> DataFrame:
        return parseable_documents.select(col("id").alias("entity_id"), inline(section))

    tables = {
        "entity": parseable_documents,
        "entity_types": flatten_section("types"),
        "entity_abilities": flatten_section("abilities"),
        "entity_moves": flatten_section("moves").select(
            "entity_id", "name", inline("details")
        ),
        "stats": flatten_section("stats").withColumnRenamed("name", "stat_name"),
    }
    specs = [
        SPECS["entity"],
        *map(_natural_key_bridge_spec, DIMENSIONS),
        SPECS["stats"],
    ]
    return check_constraints(
        tables, specs, parents={"entity": parseable_documents.filter(isnull("reason"))}
    )


def copy_with_cascade_deletes(
    source: ModelStore, delete_requests: DataFrame, target: ModelStore
) -> DataFrame:
    """Copy the model into the empty store `target`, applying `delete_requests` as cascading deletes.

    Each request specifies a `target` table (`entity` or a dimension) and the exact `name` to delete.
    Remaining rows keep their ids. Returns the before, deleted and after row counts for each table.
    """
    target.create()
    if not all(target.read(name).isEmpty() for name in _NAMED_TABLES):
        raise ValueError("The target of a deletion must be an empty store.")
    tables = read_all(source)

    def get_rows_to_delete(table: str) -> DataFrame:
        names = delete_requests.filter(col("target") == table).select("name").distinct()
        return lookup_join(tables[table], names, ["name"], "left_semi")

    target.append(
        cascade_delete(
            tables,
            TABLES,
            {table: get_rows_to_delete(table) for table in _NAMED_TABLES},
        )
    )
    counts_before = count_rows(tables).withColumnRenamed("total", "rows_before")
    counts_after = count_rows(read_all(target)).withColumnRenamed("total", "rows_after")
    rows_deleted = (col("rows_before") - col("rows_after")).alias("rows_deleted")
    return counts_before.join(counts_after, "table_name").select(
        "table_name", "rows_before", rows_deleted, "rows_after"
    )

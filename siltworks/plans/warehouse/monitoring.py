"""Source monitoring: raw-to-staging reconciliation, reject reasons and partner schema drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    isnull,
    lit,
    map_entries,
    split,
    struct,
    transform,
    when,
)

from siltworks.functions.json_values import VARIANT_LEAF_TYPE, json_type
from siltworks.operators.frames import union_all
from siltworks.operators.payloads import with_parsed_json
from siltworks.plans.warehouse.raw import with_ingest_date
from siltworks.plans.warehouse.staging import IGNORED, REJECTED, SOURCES, USABLE
from siltworks.scratch import pin
from siltworks.session import map_concurrently

# Nesting levels flattened by the first pass (all payloads) and by each later pass (deeper payloads only).
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 32


def reconcile_layers(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the staged, superseded, rejected and ignored raw rows per source and ingest date.

    `raw` maps each source name to its raw DataFrame.
    """

    def get_row_outcomes(source_name: str) -> DataFrame:
        source = SOURCES[source_name]
        selected_columns = dict.fromkeys(
            ["ingest_date", "fate", *source.key, *source.order]
        )
        classified_df = pin(
            source.classify(with_ingest_date(raw[source_name]), columns=[]).select(
                *selected_columns
            )
        )
        staged_df = source.keep_one_per_key(classified_df.filter(col("fate") == USABLE))
        dfs = [
            classified_df.select("ingest_date", "fate"),
            staged_df.select("ingest_date", lit(True).alias("kept")),
        ]
        return union_all(dfs).withColumn("source", lit(source_name))

    spark = next(iter(raw.values())).sparkSession
    return (
        union_all(map_concurrently(spark, get_row_outcomes, raw))
        .groupBy("source", "ingest_date")
        .agg(
            count("fate").alias("raw_rows"),
            count("kept").alias("staged"),
            (count_if(col("fate") == USABLE) - count("kept")).alias("superseded"),
            count_if(col("fate") == REJECTED).alias("rejected"),
            count_if(col("fate") == IGNORED).alias("ignored"),
        )
    )


def count_reject_reasons(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count each source's rejected rows by `missing`, the required fields that are absent or unparseable.

    The first and last seen dates of a reason help distinguish a transient failure from an upstream change.
    """

    def get_reject_reasons(source_name: str) -> DataFrame:
        source = SOURCES[source_name]
        missing_columns = concat_ws(
            ",", *(when(isnull(column), column) for column in source.required)
        )
        rejected_df = source.classify(
            with_ingest_date(raw[source_name]), columns=[]
        ).filter(col("fate") == REJECTED)
        return rejected_df.select(
            lit(source_name).alias("source"),
            missing_columns.alias("missing"),
            "ingest_date",
        )

    return _summarize_occurrences(
        union_all(map(get_reject_reasons, raw)), ["source", "missing"]
    )


def _summarize_occurrences(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count("*").alias("records"),
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
    )


def profile_schema_drift(feeds: DataFrame) -> DataFrame:
    """Return the record count and first and last seen dates for each partner, JSON path and type.

    For each payload, `found` accumulates the discovered fields and `closed` holds the objects not yet
    flattened. Each pass flattens several nesting levels, and only payloads with objects remaining
    continue to the next pass.
    """

    def get_child_fields(parent: Column) -> Column:
        def entry_to_field(entry: Column) -> Column:
            return struct(
                concat(parent["prefix"], entry["key"]).alias("path"),
                entry["value"].alias("value"),
            )

        return transform(map_entries(parent["json"]), entry_to_field)

    def to_typed_path(field: Column) -> Column:
        # Encode as a string, since Spark deduplicates strings by hashing but structs by pairwise comparison.
        return concat_ws(":", json_type(field["value"]), field["path"])

    def to_parent_node(field: Column) -> Column:
        prefix = concat(field["path"], lit("."))
        return struct(
            prefix.alias("prefix"),
            field["value"].try_cast(f"map<string, {VARIANT_LEAF_TYPE}>").alias("json"),
        )

    child_fields = flatten(transform("closed", get_child_fields))
    next_level_columns = {
        "found": concat("found", transform("fields", to_typed_path)),
        "closed": F.filter(
            transform("fields", to_parent_node),
            lambda parent: parent["json"].isNotNull(),
        ),
    }
    pending_df = with_parsed_json(feeds, col("body"), leaves=None).select(
        "partner",
        "ingest_date",
        array().cast("array<string>").alias("found"),
        array(struct(lit("").alias("prefix"), "json")).alias("closed"),
    )
    completed_dfs: list[DataFrame] = []
    while not completed_dfs or not pending_df.isEmpty():
        for _ in range(_FURTHER_LEVELS if completed_dfs else _FIRST_LEVELS):
            pending_df = pending_df.withColumn("fields", child_fields).withColumns(
                next_level_columns
            )
        flattened_df = pin(pending_df.drop("fields"))
        completed_dfs.append(flattened_df.filter(array_size("closed") == 0))
        pending_df = flattened_df.filter(array_size("closed") > 0)
    # Deduplicate because a path can occur twice in one payload, as in {"a.b": 1, "a": {"b": 2}}.
    distinct_fields_df = union_all(completed_dfs).withColumn(
        "field", explode(array_distinct("found"))
    )
    parts = split("field", ":", 2)
    typed_paths_df = distinct_fields_df.withColumns(
        {"json_type": parts[0], "path": parts[1]}
    )
    return _summarize_occurrences(typed_paths_df, ["partner", "path", "json_type"])

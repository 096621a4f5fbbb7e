"""Strict parsing of strings that must contain exactly one JSON object."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, get, lit, try_parse_json, when, xxhash64

from siltworks.functions.json_values import VARIANT_LEAF_TYPE, build_struct_type
from siltworks.operators.frames import with_columns_once


def with_parsed_json(
    df: DataFrame,
    text: Column,
    leaves: Mapping[str, str] | None,
    variant: str | None = None,
) -> DataFrame:
    """Add the column `json`, which is null unless `text` is exactly one well-formed JSON object.

    It is a struct with the given `leaves` (see `build_struct_type`), or a map of all members if `leaves`
    is None. If `variant` names a column, the full object is also stored there, at the path `$[0]`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel holding its hash. The sentinel is the second element only if nothing trails the value.
    """
    # Duplicate keys are valid JSON and the last value is used. Spark only exposes this as a session-wide setting.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text_hash = xxhash64("_text")
    wrapped_text = concat(
        lit("["), "_text", lit(',{"_seal":'), text_hash.cast("string"), lit("}]")
    )
    element_type = (
        f"map<string, {VARIANT_LEAF_TYPE}>"
        if leaves is None
        else build_struct_type({**leaves, "_seal": "bigint"})
    )
    variant_col = variant or "_whole"
    parsed = (
        df.withColumn("_text", text)
        .withColumn(variant_col, try_parse_json(wrapped_text))
        .withColumn("_pair", col(variant_col).try_cast(f"array<{element_type}>"))
    )
    sentinel_matches = get("_pair", 1)["_seal"].try_cast("bigint") == text_hash
    return with_columns_once(
        parsed, when(sentinel_matches, get("_pair", 0)).alias("json")
    ).drop("_text", "_whole", "_pair")

"""Parse JSON values without type coercion.

`from_json` coerces numbers to strings and cannot distinguish a missing key from an explicit null.
These parsers operate on variants, which preserve the JSON type: a type mismatch yields null for
that value without affecting other fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
)

from siltworks.functions.text import map_values

# Types for the leaf fields of a schema. Any value casts to string, but only a JSON string casts to binary.
TEXT_LEAF_TYPE = "binary"
VARIANT_LEAF_TYPE = "variant"


def build_struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build a nested struct DDL type from dotted paths and their types, so a single cast extracts every field."""
    fields: dict[str, dict[str, str]] = {}
    for path, leaf_type in leaf_types.items():
        key, _, subpath = path.partition(".")
        fields.setdefault(key, {})[subpath] = leaf_type
    return (
        "struct<"
        + ", ".join(
            f"`{key}`: {children.get('') or build_struct_type(children)}"
            for key, children in fields.items()
        )
        + ">"
    )


def coalesce_json(*values: Column) -> Column:
    """Return the first value that is neither missing nor a JSON null."""
    return coalesce(*(when(~is_variant_null(value), value) for value in values))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value: object, array, string, number, boolean or null."""
    # Keyed by the first two letters of the type name that `schema_of_variant` returns.
    types_by_prefix = {
        "OB": "object",
        "AR": "array",
        "ST": "string",
        "BI": "number",
        "DE": "number",
        "DO": "number",
        "BO": "boolean",
        "VO": "null",
    }
    return map_values(schema_of_variant(value).substr(1, 2), types_by_prefix)


def as_text(value: Column) -> Column:
    """Cast a `TEXT_LEAF_TYPE` or `VARIANT_LEAF_TYPE` field to string. Return null unless it holds a JSON string."""
    return value.try_cast(TEXT_LEAF_TYPE).cast("string")


def as_integer(value: Column, data_type: str = "int") -> Column:
    """Cast a JSON number with no decimal point or exponent to `data_type`. Return null otherwise or on overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_number(value: Column, data_type: str) -> Column:
    """Cast any JSON number to `data_type`, rounding half up. Return null if it is out of range or not a number."""
    return when(json_type(value) == "number", value.try_cast(data_type))


def as_raw_text(value: Column) -> Column:
    """Return the contents of a string, or the JSON text of any other value, for validation by a strict parser.

    A whole number written with a decimal point keeps one decimal place, so `2.0` is not accepted as an integer.
    """
    text = value.try_cast("string")
    return when(
        schema_of_variant(value).endswith(",0)"), concat(text, lit(".0"))
    ).otherwise(text)


def quote_long_decimals(text: Column, key: str) -> Column:
    """Quote each numeric literal under `key` that has more than two decimal places or an exponent.

    Parsing drops trailing zeros and normalizes exponents, making `1.500` and `15e-1`
    indistinguishable from `1.5`. Quoting preserves the original representation.
    """
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?[eE][+-]?\d++|\.\d{3,}+)"
    return regexp_replace(text, rf'"{key}"\s*:\s*({number_pattern})', f'"{key}":"$1"')

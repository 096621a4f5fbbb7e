"""Schemas of the eight normalized tables: entity, three dimension tables, three bridge tables and stats."""

from typing import NamedTuple

from siltworks.operators.relational import ColumnSpec, TableSpec

# Maximum lengths of string columns, in code points.
SHORT_TEXT_LENGTH = 50
LONG_TEXT_LENGTH = 100


def _id(name: str = "id", references: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, "bigint", required=True, references=references)


def _dimension_spec(name: str, max_length: int) -> TableSpec:
    columns = [
        _id(),
        ColumnSpec("name", "string", required=True, max_length=max_length),
        _id("first_entity_id"),
    ]
    return TableSpec(name, columns, primary_key=["id"], unique=["name"])


# Dependency order: parent tables come before the tables that reference them.
TABLES = (
    TableSpec(
        "entity",
        [
            _id(),
            ColumnSpec("name", "string", required=True, max_length=LONG_TEXT_LENGTH),
            ColumnSpec("base_experience", "int"),
            ColumnSpec("height", "int"),
            ColumnSpec("weight", "int"),
            ColumnSpec("generation", "string"),
        ],
        primary_key=["id"],
        lookups=["generation"],
    ),
    _dimension_spec("types", SHORT_TEXT_LENGTH),
    _dimension_spec("abilities", LONG_TEXT_LENGTH),
    _dimension_spec("moves", LONG_TEXT_LENGTH),
    TableSpec(
        "entity_types",
        [
            _id("entity_id", "entity"),
            _id("type_id", "types"),
            ColumnSpec("slot", "int"),
        ],
        primary_key=["entity_id", "type_id"],
        lookups=["type_id"],
    ),
    TableSpec(
        "entity_abilities",
        [
            _id("entity_id", "entity"),
            _id("ability_id", "abilities"),
            ColumnSpec("is_hidden", "boolean", required=True, default=False),
            ColumnSpec("slot", "int"),
        ],
        primary_key=["entity_id", "ability_id"],
    ),
    TableSpec(
        "entity_moves",
        [
            ColumnSpec("id", "string", required=True, max_length=SHORT_TEXT_LENGTH),
            _id("entity_id", "entity"),
            _id("move_id", "moves"),
            ColumnSpec("learn_method", "string", max_length=SHORT_TEXT_LENGTH),
            ColumnSpec("level_learned_at", "int"),
            ColumnSpec("version_group", "string", max_length=LONG_TEXT_LENGTH),
        ],
        primary_key=["id"],
        lookups=["learn_method", "move_id"],
    ),
    TableSpec(
        "stats",
        [
            _id("entity_id", "entity"),
            ColumnSpec(
                "stat_name", "string", required=True, max_length=SHORT_TEXT_LENGTH
            ),
            ColumnSpec("base_stat", "int", required=True),
            ColumnSpec("effort", "int", required=True, default=0),
        ],
        primary_key=["entity_id", "stat_name"],
        lookups=["stat_name"],
    ),
)
SPECS = {spec.name: spec for spec in TABLES}


class BridgeSpec(NamedTuple):
    """The bridge table between entities and a dimension, and its foreign key to that dimension."""

    bridge: str
    id_column: str


DIMENSIONS = {
    "types": BridgeSpec("entity_types", "type_id"),
    "abilities": BridgeSpec("entity_abilities", "ability_id"),
    "moves": BridgeSpec("entity_moves", "move_id"),
}

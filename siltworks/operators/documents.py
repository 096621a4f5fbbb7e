"""Nested JSON documents read and validated against one declaration, entirely inside the JVM."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property, reduce
from operator import and_, getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    is_variant_null,
    isnull,
    length,
    lit,
    struct,
    transform,
    try_variant_get,
    when,
)

from siltworks.functions.json_values import (
    VARIANT_LEAF_TYPE,
    TEXT_LEAF_TYPE,
    as_boolean,
    as_integer,
    as_text,
    build_struct_type,
)
from siltworks.operators.frames import with_columns_once
from siltworks.operators.payloads import with_parsed_json
from siltworks.session import built_once


@dataclass(frozen=True)
class Node:
    """A value inside a parsed document, and the pieces of the JSON path that leads to it."""

    value: Column
    path: tuple[Column | str, ...]

    def member(self, path: str) -> "Node":
        return Node(
            reduce(getitem, path.split("."), self.value), (*self.path, f".{path}")
        )

    def element(self, value: Column, index: Column) -> "Node":
        return Node(value, (*self.path, "[", index.cast("string"), "]"))

    @cached_property
    def written(self) -> Column:
        """What the document itself says here. This is slow, so it is asked only about missing values."""
        return try_variant_get(
            "_variant", concat(*map(lit, self.path)), VARIANT_LEAF_TYPE
        )


class Presence(Enum):
    """What a valid document may do with a field instead of giving it a proper value."""

    REQUIRED = auto()
    MAY_BE_NULL = auto()
    MAY_BE_ABSENT_OR_NULL = auto()


@dataclass(frozen=True)
class Field:
    """A string, boolean, int or bigint at a dotted `path`, read into the column `name`."""

    name: str
    path: str
    data_type: str
    presence: Presence = Presence.REQUIRED
    max_length: int | None = None

    def leaf_type(self) -> str:
        """Return the type to parse this member as."""
        return TEXT_LEAF_TYPE if self.data_type == "string" else VARIANT_LEAF_TYPE

    def read(self, node: Node) -> Column:
        """Return the member's typed value, or null if it has none."""
        if self.data_type == "string":
            return as_text(node.value)
        return (
            as_boolean(node.value)
            if self.data_type == "boolean"
            else as_integer(node.value, self.data_type)
        )

    def is_valid(self, node: Node) -> Column:
        """Tell whether the member is valid. Null counts as false."""
        typed = self.read(node)
        valid = (
            typed.isNotNull()
            if self.max_length is None
            else length(typed) <= self.max_length
        )
        if self.presence is not Presence.REQUIRED:
            valid |= is_variant_null(node.written)
        if self.presence is Presence.MAY_BE_ABSENT_OR_NULL:
            valid |= node.written.isNull()
        return valid


@dataclass(frozen=True)
class ArrayField:
    """An array of objects at `path`, with the methods of a `Field`. It may be absent, but not null."""

    name: str
    path: str
    members: Sequence["Field | Items"]

    def leaf_type(self) -> str:
        return f"array<{build_struct_type(_get_leaf_types(self.members))}>"

    def read(self, node: Node) -> Column:
        return transform(
            node.value,
            lambda item, index: struct(
                *_read_members(node.element(item, index), self.members)
            ),
        )

    def is_valid(self, node: Node) -> Column:
        checks = transform(
            node.value,
            lambda item, index: _all_valid(node.element(item, index), self.members),
        )
        return ~array_contains(checks, False) | node.written.isNull()


Members = Sequence[Field | ArrayField]


class DocumentSchema:
    """The members of a document, in named parts. A document is rejected for its first invalid part."""

    def __init__(self, parts: Mapping[str, Members]):
        self.parts = parts
        self.members = [member for members in parts.values() for member in members]

    def parse(self, df: DataFrame, body: str) -> DataFrame:
        """Add `corrupt`, one typed column per member, and `reason`, which is null for a valid document.

        A value that is absent, null, of another JSON type or out of range is read as null. `reason`
        is `json` for a body that is no JSON object, else the name of the first invalid part.
        """
        values, reason = self._columns()
        parsed = with_parsed_json(
            df, col(body), _get_leaf_types(self.members), variant="_variant"
        )
        corrupt = isnull("json").alias("corrupt")
        return with_columns_once(parsed, reason).select(
            *df.columns, corrupt, *values, "reason"
        )

    @built_once
    def _columns(self) -> tuple[list[Column], Column]:
        root = Node(col("json"), ("$[0]",))
        reason = when(root.value.isNull(), "json")
        for name, members in self.parts.items():
            reason = reason.when(~_all_valid(root, members), name)
        return _read_members(root, self.members), reason.alias("reason")


def _get_leaf_types(members: Members) -> dict[str, str]:
    return {member.path: member.leaf_type() for member in members}


def _read_members(parent: Node, members: Members) -> list[Column]:
    return [
        member.read(parent.member(member.path)).alias(member.name) for member in members
    ]


def _all_valid(parent: Node, members: Members) -> Column:
    return reduce(
        and_, (member.is_valid(parent.member(member.path)) for member in members)
    ).eqNullSafe(True)

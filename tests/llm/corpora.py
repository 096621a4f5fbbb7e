"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "size",
    "kept",
    "key",
    "node",
    "line",
    "lines",
    "text_hash",
    "ids",
    "_lane",
    "odd.name",
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples, optionally extended with language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_df(full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def prose(seed: int, length: int = 60) -> str:
    """Generate a text of `length` random words, with negligible overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(length))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def connect_duckdb_table(data_dir: str, table_name: str):
    """Return a DuckDB connection with a view for a single table in `data_dir`."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return connection

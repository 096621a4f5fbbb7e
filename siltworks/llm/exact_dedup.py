"""Exact deduplication that avoids skew by keeping heavy-hitter duplicates out of the shuffle.

A Misra-Gries sketch finds every digest that may exceed a given fraction of the rows. These candidates
are counted exactly, and the id to keep for each confirmed heavy hitter is broadcast, so its duplicates
are resolved map-side. All other digests form small groups and are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    row_number,
    sha2,
)

from siltworks.llm.rows import select_as, unnest_row, nest_row
from siltworks.scratch import pin_as_table

# Fraction of rows above which a text is a heavy hitter. Also the minimum support that Spark's `freqItems` accepts.
HEAVY_HITTER_FRACTION = 1e-4

# Matches any run of ASCII whitespace except a single space, for which the replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of `text` after collapsing ASCII whitespace runs to one space. Null counts as empty."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE, " "), 256
    )


def find_heavy_hitters(digests: DataFrame, row_count: int, support: float) -> DataFrame:
    """Return `text_sha256`, `keep_id` and `group_size` for duplicated digests in more than `support * row_count` rows.

    The sketch has 1 / `support` counters, which bounds the size of the result and both broadcasts. One
    sketch is built per core, so the merge cost does not grow with the table.
    """
    num_cores = digests.sparkSession.sparkContext.defaultParallelism
    frequent_items = (
        digests.coalesce(num_cores).freqItems(["text_sha256"], support).toDF("suspects")
    )
    candidates = frequent_items.select(explode("suspects").alias("text_sha256"))
    candidate_counts = (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return pin_as_table(
        candidate_counts.filter(col("group_size") > max(1.0, support * row_count))
    ).rows


def find_exact_duplicates(
    docs: DataFrame, heavy_hitter_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Full texts are compared regardless of length, and null equals empty. Exactly one row per group is
    kept: the one with the lowest `doc_id`, with ties broken arbitrarily. Null ids sort last.
    Other columns are ignored, and empty input produces no rows.
    """
    digests, row_count = pin_as_table(select_as(docs, **_digest_columns()))
    return _judged(
        digests, find_heavy_hitters(digests, row_count, heavy_hitter_fraction)
    ).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, heavy_hitter_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns."""
    digests, row_count = pin_as_table(select_as(docs, **_digest_columns()))
    flagged = _judged(
        nest_row(docs, **_digest_columns()),
        find_heavy_hitters(digests, row_count, heavy_hitter_fraction),
        col("row.text"),
    )
    return unnest_row(flagged.filter("kept"))


def _digest_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_sha256": text_digest(col("text"))}


def _judged(df: DataFrame, heavy_hitters: DataFrame, *tiebreakers: Column) -> DataFrame:
    joined = df.join(broadcast(heavy_hitters), "text_sha256", "left")
    is_known_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    rank_window = Window.partitionBy("text_sha256").orderBy(
        asc_nulls_last("doc_id"), *tiebreakers
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = joined.filter(~is_known_duplicate).withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return ranked.unionByName(
        joined.filter(is_known_duplicate).withColumn("kept", lit(False))
    )

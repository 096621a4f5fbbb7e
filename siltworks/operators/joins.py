"""Many-to-one joins on keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# With a few numeric columns per row, a hash table of this many rows stays near 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its measured `row_count` is within the limit.

    Adaptive query execution (AQE) switches to a broadcast only after both sides are shuffled. Hinting
    up front avoids shuffling a text-heavy table. No hint is added if the session disables broadcasts.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        broadcast(df) if broadcast_enabled and row_count <= MAX_BROADCAST_ROWS else df
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `df` on `keys` using null-safe equality.

    AQE broadcasts `lookup` if its runtime size is small, and otherwise splits skewed partitions.
    Skew handling applies only when both sides come directly from a shuffle whose partitioning is not
    required downstream. A plain join next to an aggregation on the same keys reuses that aggregation's
    shuffle and so sends a hot key to one task; a null-safe join gets its own shuffle.
    Two lookup joins on the same keys would also share a shuffle, so pin the result of the first.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

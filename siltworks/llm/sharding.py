"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored by hashing the record's key with the shard id, and the record is assigned to the
lowest-scoring shard. Scores are independent of the other shards, so adding a shard only moves records
into it, and removing or reweighting a shard only moves records from or to that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from siltworks.llm.rows import unnest_row, with_shuffled_offset, nest_row


def uniform_shard_weights(count: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `count` - 1."""
    return dict.fromkeys(range(count), 1.0)


def rendezvous_shard(
    key: Column, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard for a key. Each shard's expected share of the keys is proportional to its weight.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    treated as a regular key, and ties go to the lowest shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Give at least one shard, and each a positive weight.")

    def score_shard(shard: int, weight: float) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), lit(shard), key.cast("string")), 12
        )
        score = -log((hash_bits + 0.5) / 2.0**52) / float(weight)
        return struct(score.alias("time"), lit(shard).alias("shard"))

    return array_min(
        array(*(score_shard(shard, weight) for shard, weight in weights.items()))
    )["shard"]


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Mapping[int, float],
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous 0-based index per shard in deterministic shuffled order.

    Records with the same key, including null, share a shard but get distinct slots. Pass tie-breaker
    columns as `ties` to make their order deterministic and spread a hot key across tasks.
    Existing `shard` or `slot` columns are overwritten, and empty input produces no rows.
    """
    sort_cols = {
        f"order_{index}": col(name).cast("string")
        for index, name in enumerate([key, *ties])
    }
    sharded = nest_row(df, shard=rendezvous_shard(col(key), weights, seed), **sort_cols)
    with_slots = with_shuffled_offset(
        sharded, "shard", list(sort_cols), lit(1), "slot", seed
    )
    return unnest_row(with_slots, shard=col("shard"), slot=col("slot"))


def find_moved_records(
    df: DataFrame,
    key: str,
    before: Mapping[int, float],
    after: Mapping[int, float],
    seed: int = 0,
) -> DataFrame:
    """Return the records reassigned by resharding, with `from_shard` and `to_shard`. Requires no shuffle."""
    old_shard, new_shard = (
        rendezvous_shard(col(key), weights, seed) for weights in (before, after)
    )
    return df.filter(old_shard != new_shard).withColumns(
        {"from_shard": old_shard, "to_shard": new_shard}
    )


def write_shards(
    sharded: DataFrame, output_path: str, records_per_part: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new path, partitioned as `shard=<n>/part=<m>` and sorted by slot.

    Each part is written by one task, so large shards are written in parallel.
    """
    partitioned = sharded.withColumn(
        "part", floor(col("slot") / records_per_part)
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_path)

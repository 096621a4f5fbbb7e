"""Split a step that shuffles one row per word into multiple passes to reduce peak disk usage."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright

WORDS_PER_PASS = 6_000_000

# Every pass rescans the input, so beyond this limit passes get larger rather than more numerous.
_MAX_PASSES = 8

# Enough words per task to amortize the fixed overhead of a Python task.
_WORDS_PER_TASK = 2_000_000

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Mask and bit offset of the 12-bit tag that assigns a hash to a pass.
_TAG, _TAG_PLACE = 0xFFF, 32


@dataclass(frozen=True)
class Pass:
    """One of `count` passes. Every hash belongs to exactly one pass."""

    number: int
    count: int

    def takes(self, hash_col: str) -> Column:
        """Return a predicate that is true where the hash in `hash_col` belongs to this pass."""
        return (
            shiftright(hash_col, _TAG_PLACE).bitwiseAND(_TAG) % self.count
            == self.number
        )

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the 64-bit hashes that belong to this pass."""
        return np.flatnonzero(self.owns((hashes >> _TAG_PLACE).astype(np.uint16)))

    def owns(self, tags: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tags that assign a hash to this pass (see `tag_hashes`)."""
        tags = tags & _TAG
        # Integer division is much faster than modulo in NumPy.
        return tags - tags // self.count * self.count == self.number


def tag_hashes(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Overwrite the tag bits of unsigned 64-bit hashes so that `tags` determine their passes."""
    return (
        hashes & ~np.uint64(_TAG << _TAG_PLACE)
        | (tags & _TAG).astype(np.uint64) << _TAG_PLACE
    )


def coalesce_for_pass(df: DataFrame, words: int, part: Pass) -> DataFrame:
    """Coalesce `df` to a partition count based on the pass's share of `words` and the number of cores."""
    return df.coalesce(_get_num_tasks(df.sparkSession, words, part))


@contextmanager
def shuffles_for_pass(spark: SparkSession, words: int, part: Pass) -> Iterator[None]:
    """Temporarily cap shuffle partitions for one pass, since the session setting is sized for all `words` at once."""
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF,
        min(int(original_partitions), _get_num_tasks(spark, words, part)),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def _get_num_tasks(spark: SparkSession, words: int, part: Pass) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(words / part.count / _WORDS_PER_TASK / cores), 1)


def passes_for(
    words: int, words_per_pass: int = WORDS_PER_PASS, max_passes: int = _MAX_PASSES
) -> list[Pass]:
    """Return the passes needed to process the given number of words; there is always at least one."""
    num_passes = min(max(math.ceil(words / words_per_pass), 1), max_passes)
    return [Pass(index, num_passes) for index in range(num_passes)]

"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are shuffled, concatenated and repeated until its target is reached, and the
stream is split into blocks with a fixed word count. The number of blocks is the source's exact quota.
A binary tree over the output shards splits the quotas at each node with a multivariate hypergeometric
draw, which is equivalent to shuffling all blocks globally and partitioning them into shards. Each
shard then takes its own range of each source's permuted blocks and shuffles its documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    regexp_count,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from siltworks.llm.rows import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key_columns,
    select_as,
    unnest_row,
    with_shuffled_offset,
    nest_row,
)
from siltworks.llm.words import expand_spans
from siltworks.operators.frames import explode_range
from siltworks.operators.joins import broadcast_if_small, lookup_join
from siltworks.scratch import MaterializedResult, pin_as_table

# One weight per source: a mapping by name, or a function of the names sorted by code point, nulls last.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Per-source metadata is collected to the driver, so mixes with more sources than this are rejected.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000
_BLOCKS_PER_SHARD = 1024
_MIN_SHARDS = 8
_DOCUMENT_KEYS = [*DOCUMENT_KEY, "source"]


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix, with their repeats and shard assignments. Contains no text."""

    documents: DataFrame
    draws: MaterializedResult
    shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `shards`."""
        assignments = self.draws.rows.groupBy(*_DOCUMENT_KEYS).agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        return _build_usage_report(
            lookup_join(self.documents, assignments, _DOCUMENT_KEYS),
            col("size") * F.size(shards),
            shards,
        )

    def delivered(self, docs: DataFrame) -> DataFrame:
        """Mix `docs` and return the columns of `usage`, with `taken` and `shards` measured from the actual output."""
        actual = (
            _get_document_sizes(self.apply(docs))
            .withColumn("shard", spark_partition_id())
            .groupBy(*_DOCUMENT_KEYS)
        )
        actual = actual.agg(
            F.sum("size").alias("words"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        # Duplicate rows go to the same shards, so divide the totals evenly among them.
        shards = F.filter(
            coalesce("shards", array()), lambda _, index: index % col("count") == 0
        )
        return _build_usage_report(
            lookup_join(self.documents, actual, _DOCUMENT_KEYS),
            expr("nvl(words, 0) div count"),
            shards,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the columns of `docs`: partition n is shard n, in shuffled order."""
        rows = nest_row(
            docs, **document_key_columns(), source=col("source").cast("string")
        )
        sampled = lookup_join(
            rows, broadcast_if_small(*self.draws), _DOCUMENT_KEYS, "inner"
        )
        sort_key = xxhash64(lit(self.seed), "epoch", *_DOCUMENT_KEYS)
        return unnest_row(
            sampled.repartitionById(self.shards, "shard").sortWithinPartitions(sort_key)
        )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(sizes)
    remaining_words = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        target = min(
            remaining_words * nonzero_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and to `shard` itself.

    Only the path from the root to this leaf is sampled. Each node's draw is seeded by its shard
    range, so all leaves compute the same split without coordination.
    """
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_total = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_total)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs`, using each document at most `max_repeats` times.

    Documents are never split, so a source misses its target by at most half a document. The plan
    is deterministic given the rows and `seed`. Null is treated as a regular source, and sources
    missing from a weights mapping get weight 0. Texts without words have size 0 and are not sampled.
    Duplicate rows (same id, text and source) are all counted and are sampled together. Other columns
    are ignored, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_sizes = _get_document_sizes(docs)
    documents = pin_as_table(doc_sizes.groupBy(*doc_sizes.columns).count()).rows
    word_count = col("size") * col("count")
    source_targets = _build_source_targets_table(
        documents.groupBy("source").agg(F.sum(word_count)), weights, share, max_repeats
    )
    documents = lookup_join(
        documents, broadcast(spark.createDataFrame(source_targets)), ["source"]
    )

    targets = source_targets["target"].to_numpy()
    block_words = max(block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    quotas = np.ceil(targets / block_words).astype(np.int64)
    shards = shards or max(_MIN_SHARDS, math.ceil(quotas.sum() / _BLOCKS_PER_SHARD))
    blocks = spark.range(shards).mapInArrow(
        partial(_assign_blocks, quotas, shards, seed),
        "source_number bigint, block bigint, shard int",
    )

    with_offsets = with_shuffled_offset(
        documents.filter("size > 0"),
        "source_number",
        DOCUMENT_KEY,
        word_count,
        "offset",
        seed,
    )
    start = col("epoch") * col("source_size") + col("offset")
    sampled = explode_range(with_offsets, lit(0), lit(max_repeats - 1), "epoch").filter(
        start + word_count / 2 <= col("target")
    )
    with_blocks = sampled.withColumn("block", floor(start / block_words))
    draws = with_blocks.join(blocks.hint("merge"), ["source_number", "block"])
    return MixPlan(
        documents,
        pin_as_table(draws.select(*_DOCUMENT_KEYS, "epoch", "shard")),
        shards,
        seed,
    )


def _get_document_sizes(docs: DataFrame) -> DataFrame:
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    return select_as(
        docs, **document_key_columns(), source=col("source").cast("string"), size=size
    )


def _build_usage_report(
    documents: DataFrame, sampled_words: Column, shards: Column
) -> DataFrame:
    usage = documents.withColumns({"taken": sampled_words, "shards": shards})
    rows = explode_range(usage, lit(1), col("count"), "repeat")
    return rows.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def _build_source_targets_table(
    source_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> pa.Table:
    size_by_source = dict(source_sizes.limit(MAX_SOURCES + 1).collect())
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": np.arange(len(names)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(
                compute_source_targets(
                    sizes, source_weights, share * sum(sizes), max_repeats
                ),
                pa.float64(),
            ),
        }
    )


def _assign_blocks(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Affine permutation: a stride coprime to a source's block count visits each block exactly once.
    rng = np.random.default_rng(seed)
    moduli = np.maximum(quotas, 1)
    shifts = rng.integers(moduli)
    strides = rng.integers(moduli)
    while (not_coprime := np.gcd(strides, moduli) > 1).any():
        strides += not_coprime
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = compute_shard_quotas(quotas, shards, shard, seed)
            sources = np.repeat(np.arange(len(quotas)), counts)
            blocks = (
                expand_spans(offsets, counts) * strides[sources] + shifts[sources]
            ) % moduli[sources]
            yield pa.record_batch(
                {
                    "source_number": sources,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard, np.int32),
                }
            )

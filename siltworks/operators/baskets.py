"""Exact frequent item pair mining for market basket analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import top_n_per_key
from siltworks.scratch import pin


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 128
) -> DataFrame:
    """Return `item_a` < `item_b` and `baskets` for the pairs that share at least `min_baskets` baskets.

    `basket_items` must have distinct, non-null rows of `basket` and `item`, and is scanned twice.

    Generating all pairs in a basket is quadratic in its size, so this uses a prefix-filtered overlap
    join (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning",
    2006). Each item's baskets are ordered by size: the `min_baskets - 1` largest form its suffix and
    the rest its prefix. A frequent pair must share a basket that is in both prefixes, so candidates
    come from the smaller baskets alone, and very large baskets are only probed to verify them.
    """
    sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    entries = pin(
        lookup_join(basket_items, sizes, ["basket"], "inner").select(
            struct("size", "basket").alias("basket"), "item"
        )
    )
    largest_baskets = top_n_per_key(
        entries, ["item"], [desc("basket")], min_baskets, "place"
    )
    prefix_bounds = pin(
        largest_baskets.groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("largest"))
        .filter(size("largest") == min_baskets)
        .select(
            "item",
            col("largest")[0].alias("last_open"),
            F.slice("largest", 2, min_baskets).alias("held"),
        )
    )
    prefix_entries = lookup_join(entries, prefix_bounds, ["item"], "inner").filter(
        col("basket") <= col("last_open")
    )
    candidates = _count_cooccurrences(
        prefix_entries.select("basket", "item"), block_size
    )
    return _complete_pair_counts(candidates, prefix_bounds, entries).filter(
        col("baskets") >= min_baskets
    )


def _count_cooccurrences(entries: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets shared by each item pair. Large baskets are tiled to spread the work across tasks."""
    block_count = ceil(col("basket.size") / block_size)
    blocks = pin(
        entries.groupBy(
            "basket", pmod(xxhash64("item"), block_count).alias("block")
        ).agg(collect_list("item").alias("items"))
    )
    untiled = blocks.filter(block_count == 1).select(
        col("items").alias("items_a"), col("items").alias("items_b")
    )

    def build_tiles(side: str, other_side: str) -> DataFrame:
        tiles = blocks.filter(block_count > 1).select(
            "basket",
            col("block").alias(f"block_{side}"),
            explode(sequence(lit(0), block_count - 1)).alias(f"block_{other_side}"),
            col("items").alias(f"items_{side}"),
        )
        # Tiles are small but explode into many rows, so their partitions must not be coalesced by size.
        return tiles.repartition(
            entries.sparkSession.sparkContext.defaultParallelism,
            "basket",
            "block_a",
            "block_b",
        )

    tiled = build_tiles("a", "b").join(
        build_tiles("b", "a"), ["basket", "block_a", "block_b"]
    )
    return (
        untiled.unionByName(tiled.select("items_a", "items_b"))
        .select(explode("items_a").alias("item_a"), "items_b")
        .select("item_a", explode("items_b").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )


def _complete_pair_counts(
    candidates: DataFrame, prefix_bounds: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add the uncounted shared baskets, which are all in the suffix of the item whose prefix ends first."""
    for side in "ab":
        bounds = prefix_bounds.select(
            col("item").alias(f"item_{side}"), struct("last_open", "held").alias(side)
        )
        candidates = lookup_join(candidates, bounds, [f"item_{side}"], "inner")

    def select_by_prefix_end(if_a: str, if_b: str) -> Column:
        return when(col("a.last_open") <= col("b.last_open"), col(if_a)).otherwise(
            col(if_b)
        )

    probes = candidates.select(
        "item_a",
        "item_b",
        "met",
        select_by_prefix_end("item_b", "item_a").alias("item"),
        explode_outer(select_by_prefix_end("a.held", "b.held")).alias("basket"),
    )
    return (
        lookup_join(probes, entries.withColumn("found", lit(True)), ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("met") + count("found")).alias("baskets"))
    )

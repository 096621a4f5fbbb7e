"""Recommend products bought by users with similar purchase histories.

Users are clustered by label propagation on the bipartite user-product graph. Each step is a join and an
aggregation over purchases, which avoids all-pairs user-product and product-product comparisons.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from siltworks.operators.frames import union_all, explode_range
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import latest_per_key, top_n_per_key
from siltworks.operators.ordered import SUM, aggregate_preceding
from siltworks.plans.sales.report import sales_with_day
from siltworks.scratch import pin, pin_as_table

# Maximum products per user to collect into an array. Users above this limit take the row-based path.
_LONGEST_LIST = 256
_PURCHASES_PER_PARTITION = 500_000


def recommend_products(
    transactions: DataFrame, before: date, k: int = 10, iterations: int = 1
) -> DataFrame:
    """Return the top `k` products, ranked by `place` from 1, for each user with a purchase prior to `before`.

    Products are ranked by buyer count within the user's cluster, falling back to overall buyer count.
    Products already purchased are excluded, so a user gets fewer than `k` only if they bought nearly all.
    """
    purchases = sales_with_day(transactions.dropna(subset=["user_id", "product_id"]))
    interactions = pin(
        purchases.filter(col("transaction_day") < before)
        .groupBy("user_id", "product_id")
        .count()
    )
    buyer_counts = pin_as_table(
        interactions.groupBy("product_id").agg(count("*").alias("buyers"))
    ).rows
    # Rare products are a stronger preference signal. Integer weights make the sums order-independent.
    weight = ceil(col("count") * 1e6 / sqrt("buyers"))
    weighted = pin(
        lookup_join(interactions, buyer_counts, ["product_id"]).withColumn(
            "weight", weight
        )
    )
    clustered = pin(
        lookup_join(
            weighted, cluster_users_by_purchases(weighted, iterations), ["user_id"]
        )
    )
    rankings = pin_as_table(_rank_products_by_group(clustered, buyer_counts)).rows

    hot = pin_as_table(
        clustered.groupBy("user_id", "group")
        .count()
        .filter(col("count") > _LONGEST_LIST)
    )
    regular = (
        lookup_join(clustered, hot.rows.select("user_id"), ["user_id"], "left_anti")
        if hot.counted
        else clustered
    )
    top_k = _select_top_k_from_arrays(
        regular.repartition(
            _estimate_num_partitions(buyer_counts, "buyers"), "user_id"
        ),
        rankings,
        k,
    )
    return (
        top_k.union(_select_top_k_from_rows(hot.rows, interactions, rankings, k))
        if hot.counted
        else top_k
    )


def cluster_users_by_purchases(purchases: DataFrame, iterations: int) -> DataFrame:
    """Assign each `user_id` a cluster label, `group`, by label propagation. Labels are product IDs.

    Each user is initialized with their highest-weighted product. In each iteration, products take the
    label with the most purchases, then users take the label with the highest total weight in their purchases.
    """

    def select_top_label(votes: DataFrame, key: str) -> DataFrame:
        return latest_per_key(
            votes.select(key, "group", "weight"), [key], ["weight", "group"]
        ).drop("weight")

    def propagate(
        target_key: str, labels: DataFrame, source_key: str, weight_col: str
    ) -> DataFrame:
        votes = lookup_join(purchases, labels, [source_key]).groupBy(
            target_key, "group"
        )
        return select_top_label(
            votes.agg(F.sum(weight_col).alias("weight")), target_key
        )

    user_labels = select_top_label(
        purchases.withColumnRenamed("product_id", "group"), "user_id"
    )
    for _ in range(iterations):
        user_labels = propagate(
            "user_id",
            propagate("product_id", user_labels, "user_id", "count"),
            "product_id",
            "weight",
        )
    return user_labels


def _rank_products_by_group(clustered: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Rank products by buyer count within each group, as `position`. The null group holds the overall ranking."""
    group_counts = clustered.groupBy("group", "product_id", "buyers").agg(
        count("*").alias("members")
    )
    order = [desc("members"), desc("buyers"), "product_id"]
    ranked = aggregate_preceding(
        union_all([group_counts, buyer_counts]), ["group"], order, SUM, lit(1), "ahead"
    )
    return ranked.select(
        "group", "product_id", (zeroifnull("ahead") + 1).alias("position")
    )


def _estimate_num_partitions(counts: DataFrame, count_col: str) -> int:
    """Estimate a partition count from the sum of `count_col`, to limit the purchases per partition."""
    total_purchases = counts.agg(F.sum(count_col)).first()[0] or 0
    return max(
        counts.sparkSession.sparkContext.defaultParallelism,
        total_purchases // _PURCHASES_PER_PARTITION,
    )


def _select_top_k_from_arrays(
    clustered: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Select the top `k` unpurchased products using array operations on one row per user.

    A user's n purchased products are removed from the top n + k of the group and overall rankings.
    """
    ranked = sort_array(collect_list(struct("position", "product_id")))["product_id"]
    top_products = (
        rankings.filter(col("position") <= _LONGEST_LIST + k)
        .groupBy("group")
        .agg(ranked.alias("in_group"))
    )
    overall = top_products.filter(isnull("group")).select(
        col("in_group").alias("overall")
    )
    users = clustered.groupBy("user_id", "group").agg(
        collect_list("product_id").alias("owned")
    )
    candidates = concat(
        *(F.slice(ranking, 1, size("owned") + k) for ranking in ("in_group", "overall"))
    )
    top_k = posexplode(F.slice(array_except(candidates, "owned"), 1, k)).alias(
        "place", "product_id"
    )
    recommended = (
        lookup_join(users, top_products, ["group"])
        .crossJoin(broadcast(overall))
        .select("user_id", top_k)
    )
    return recommended.withColumn("place", col("place") + 1)


def _select_top_k_from_rows(
    users: DataFrame, interactions: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Select the top `k` unpurchased products using user-product rows, which spreads hot keys across partitions."""
    purchased = lookup_join(
        interactions, users.select("user_id"), ["user_id"], "left_semi"
    )
    candidates = (
        union_all([_generate_candidates(users, rankings, k), purchased])
        .repartition(_estimate_num_partitions(users, "count"), "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.min("in_group").alias("in_group"),
            F.min("overall").alias("overall"),
            count("count").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    top_k = top_n_per_key(
        candidates, ["user_id"], [asc_nulls_last("in_group"), "overall"], k, "place"
    )
    return top_k.select("user_id", "place", "product_id")


def _generate_candidates(users: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Return the top n + k of the group and overall rankings for each user with n purchased products.

    These candidates always include the user's top `k` unpurchased products.
    """
    users = users.withColumn("group", explode(array("group", lit(None))))
    positions = explode_range(users, lit(1), col("count") + k, "position")
    return lookup_join(positions, rankings, ["group", "position"], "inner").select(
        "user_id",
        "product_id",
        when(isnotnull("group"), col("position")).alias("in_group"),
        when(isnull("group"), col("position")).alias("overall"),
    )

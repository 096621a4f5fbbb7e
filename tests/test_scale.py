"""Check that plans stay parallel when a hot key holds a third of the rows, and that scans avoid redundant work."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_millis, when

from siltworks.operators.baskets import find_frequent_pairs
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import latest_per_key, top_n_per_key
from siltworks.operators.ordered import SUM, aggregate_preceding
from siltworks.operators.sessions import sessionize
from siltworks.plans.catalog.documents import get_first_valid_documents, parse_responses
from siltworks.plans.sales.report import build_daily_sales
from siltworks.plans.warehouse.staging import LOGS, OFFERS, TRANSACTIONS, stage_source
from siltworks.sources.tables import read_table
from tests.helpers import assert_rows, get_executed_plan

ROW_COUNT = 60_000


@pytest.fixture
def hot_rows(spark, settings):
    """Return rows of which a third share one key within one minute, and scale the skew thresholds down to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, ROW_COUNT, numPartitions=8).select(
        "id", key.alias("key"), timestamp_millis("id").alias("ts")
    )


def assert_balanced_partitions(df) -> None:
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == ROW_COUNT and max(sizes) < 0.15 * ROW_COUNT


def test_lookup_join_with_aggregate_splits_the_hot_key(hot_rows):
    joined = lookup_join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert_balanced_partitions(joined)
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.max("count"), F.max("ts"), F.max("id"))
    )


def test_running_sum_splits_the_hot_key(hot_rows):
    assert_balanced_partitions(
        aggregate_preceding(hot_rows, ["key"], ["id"], SUM, col("id"), "before")
    )


def test_sessionize_splits_the_hot_key(hot_rows):
    assert_balanced_partitions(sessionize(hot_rows, "key", "ts"))


def test_rows_per_key_are_reduced_before_the_shuffle(hot_rows):
    assert "partial_max_by" in get_executed_plan(
        latest_per_key(hot_rows, ["key"], ["id"])
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(top_n_per_key(hot_rows, ["key"], ["id"], 3, "place")),
    )


def test_large_basket_avoids_pair_explosion(spark):
    item_count = 300_000
    large_basket = spark.range(item_count).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    two_item_baskets = spark.range(2 * item_count).select(
        floor(col("id") / 2), col("id") % item_count
    )
    pairs = find_frequent_pairs(large_basket.union(two_item_baskets), min_baskets=3)
    assert_rows(pairs.groupBy("baskets").count(), [(3, item_count // 2)])


def test_daily_sales_uses_predicate_pushdown_and_column_pruning(
    spark, settings, tables_root
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    shop_tables = [
        read_table(spark, str(tables_root / "sf0.001"), name)
        for name in ("shop_transactions", "shop_products")
    ]
    plan = get_executed_plan(build_daily_sales(*shop_tables))
    assert "GreaterThan(quantity,0)" in plan and "user_id" not in plan
    assert plan.index("Join") < plan.rindex("partial_sum")


def test_payloads_are_parsed_once_and_inside_the_jvm(spark, tables_root):
    data_dir = str(tables_root / "sf0.001")
    documents = get_first_valid_documents(
        parse_responses(read_table(spark, data_dir, "api_entities"))
    )
    for parsed in (
        documents,
        *(
            stage_source(spark, data_dir, source)
            for source in (TRANSACTIONS, LOGS, OFFERS)
        ),
    ):
        plan = get_executed_plan(parsed)
        assert plan.count("parseJson") == 1 and "Python" not in plan

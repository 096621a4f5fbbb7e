"""Entry points that train and apply the models on a directory containing the shop tables and `nav_logs`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from siltworks.plans.learning.behaviour import score_sessions, segment_users
from siltworks.plans.learning.categories import suggest_categories
from siltworks.plans.learning.demand import forecast_demand
from siltworks.plans.learning.recommendations import recommend_products
from siltworks.plans.warehouse.marts import user_dimension
from siltworks.plans.warehouse.staging import LOGS, stage_source
from siltworks.sources.tables import read_table


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names and predict a category for every product."""
    return suggest_categories(read_table(spark, data_dir, "shop_products"))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their behavioural profile."""
    return segment_users(
        user_dimension(
            stage_source(spark, data_dir, LOGS, "user_id", "ts", "event", "value")
        )
    )

"""Test the models against simple baselines on holdout data, and on sparse or empty inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from siltworks.functions.categories import CATEGORIES
from siltworks.plans.learning import queries, recommendations
from siltworks.plans.learning.behaviour import (
    PROFILE_FEATURES,
    score_sessions,
    segment_users,
    build_session_features,
)
from siltworks.plans.learning.categories import HOLDOUT_DIVISOR, suggest_categories
from siltworks.plans.learning.demand import forecast_demand
from siltworks.plans.learning.recommendations import recommend_products
from siltworks.plans.warehouse.duckdb_sql import SESSION_EVENTS, USER_DIMENSION
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    create_df,
    collect_rows,
    get_max_shuffle_rows,
)

START_DATE = date(2024, 3, 4)
EVENTS_SCHEMA = (
    "event_id string, user_id string, ts timestamp, event string, source string"
)


@pytest.fixture(scope="module")
def large_dir(tables_root):
    return str(tables_root / "sf0.1")


def sales(*rows):
    """Build transactions from (user, product, days before START_DATE, quantity) tuples."""
    return create_df(
        [
            (
                n,
                product,
                user,
                str(START_DATE - timedelta(days_ago)),
                units,
                Decimal(1),
                START_DATE,
            )
            for n, (user, product, days_ago, units) in enumerate(rows)
        ],
        "shop_transactions",
    )


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, large_dir):
    suggestions = collect_rows(queries.category_suggestions(spark, large_dir))
    holdout_matches = [
        label == predicted
        for product, label, predicted, _ in suggestions
        if label and product % HOLDOUT_DIVISOR == 0
    ]
    assert np.mean(holdout_matches) >= 0.7
    assert all(
        predicted in CATEGORIES and 0 <= confidence <= 1
        for _, _, predicted, confidence in suggestions
    )


def test_category_suggestions_train_only_on_consistent_training_labels(spark):
    training = [
        (1, "red ball", " Toys"),
        (1, "zebra", "Toys "),
        (2, "oak desk", "Furniture"),
    ]
    excluded = [
        (5, "Ball", "Books"),
        (10, "Ball", "Books"),
        (3, "Ball", "Books"),
        (3, None, None),
        (4, "desk", "toys"),
    ]
    suggestions = suggest_categories(
        create_df([*training, *excluded, (None, "ball", "Books")], "shop_products")
    )
    expected = [
        (1, "Toys", "Toys"),
        (2, "Furniture", "Furniture"),
        (3, None, "Toys"),
        (4, None, "Furniture"),
    ]
    assert_rows(
        suggestions.drop("confidence"),
        [*expected, (5, "Books", "Toys"), (10, "Books", "Toys")],
    )
    assert_rows(
        suggest_categories(create_df([(1, None, None)], "shop_products")),
        [(1, None, CATEGORIES[0], 1 / 6)],
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    products = create_df([(1, "ball", "Toys")], "shop_products")
    history = [
        (1, 1, days_ago, 70 if days_ago % 7 == 0 else 7) for days_ago in range(1, 22)
    ]
    forecast = forecast_demand(
        sales(*history, (1, 1, 0, 5000)), products, START_DATE, days=2
    )
    next_day = START_DATE + timedelta(1)
    zero_demand = [
        (category, day, 0, 0.0)
        for category in CATEGORIES
        for day in (START_DATE, next_day)
    ]
    assert_rows(
        forecast,
        [
            ("Toys", START_DATE, 5000, 70.0),
            ("Toys", next_day, 0, 7.0),
            *zero_demand[:-2],
        ],
    )
    assert_rows(forecast_demand(sales(), products, START_DATE, days=2), zero_demand)


def test_forecast_uses_old_sales_and_is_stable_across_history_lengths(spark):
    def forecast_next_day(history):
        forecast = forecast_demand(
            sales(*history),
            create_df([(1, "ball", "Toys")], "shop_products"),
            START_DATE,
            days=1,
        )
        return forecast.where("category = 'Toys'").first().forecast_units

    assert forecast_next_day(
        [(1, 1, days_ago, 50) for days_ago in range(183, 400)]
    ) == pytest.approx(50)
    forecasts = [
        forecast_next_day(
            [(1, 1, days_ago, 200 - 10 * days_ago) for days_ago in range(1, days + 1)]
        )
        for days in (13, 14)
    ]
    assert forecasts[1] == pytest.approx(forecasts[0], rel=0.15)


def test_recommendations_rank_by_affinity_and_fall_back_to_popularity(spark):
    niche_sales = [(1, 10, 9, 1), (1, 10, 8, 1), (1, 11, 9, 1), (2, 10, 1, 1)]
    popular_sales = [(user, 20, 1, 1) for user in (3, 4, 5)]
    excluded_sales = [(6, 30, 0, 1), (7, 31, 1, 0), (None, 32, 1, 1)]
    recommended = recommend_products(
        sales(*niche_sales, *popular_sales, *excluded_sales), START_DATE
    )
    expected_fallbacks = [
        (user, rank, product)
        for user in (3, 4, 5)
        for rank, product in [(1, 10), (2, 11)]
    ]
    assert_rows(recommended, [(1, 1, 20), (2, 1, 11), (2, 2, 20), *expected_fallbacks])


def test_recommendations_do_not_shuffle_candidates_or_depend_on_list_size_threshold(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    purchases = [
        (user, int(product), 1, 1)
        for user in range(300)
        for product in rng.zipf(1.3, 1 + user % 6) % 80
    ]
    recommended = recommend_products(sales(*purchases), START_DATE)
    assert get_max_shuffle_rows(recommended) <= len(purchases)
    expected = collect_rows(recommended)
    assert len(expected) == 3000
    monkeypatch.setattr(recommendations, "_LONGEST_LIST", 2)
    assert_rows(recommend_products(sales(*purchases), START_DATE), expected)


def test_segments_have_low_variance_and_do_not_depend_on_partitioning(
    spark, settings, tables_root
):
    data_dir = str(tables_root / "sf0.01")
    segments = (
        queries.user_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    profiles = (
        connect_duckdb(data_dir)
        .sql(USER_DIMENSION)
        .df()
        .set_index("user_id")
        .sort_index()
    )
    log_features = np.log1p(profiles[list(PROFILE_FEATURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(segments.segment).transform(
        "mean"
    )
    assert list(segments.index) == list(profiles.index) and set(
        segments.segment
    ) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (
        scaled_features**2
    ).to_numpy().sum()
    assert (
        segments.segment_size == segments.groupby("segment").segment.transform("size")
    ).all()
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows(queries.user_segments(spark, data_dir), segments.itertuples())


@pytest.mark.parametrize("users", [0, 1, 3])
def test_users_with_equal_profiles_share_a_segment(spark, users):
    schema = "user_id string, events bigint, sessions bigint, active_days bigint, purchases bigint, spend double"
    profiles = create_df(
        [(f"u{n}", 1, 1, 1, 0, -float(n)) for n in range(users)], schema
    )
    assert_rows(segment_users(profiles), [(f"u{n}", 0, users) for n in range(users)])


def test_session_features_use_only_the_first_event_and_earlier_sessions(spark):
    noon = datetime(2024, 3, 3, 12)
    clickstream = [
        (0, "home", None),
        (1, "purchase", "ad"),
        (1440, "view", "mail"),
        (1441, "purchase", None),
    ]
    events = create_df(
        [
            (f"e{minute}", "u", noon + timedelta(minutes=minute), *rest)
            for minute, *rest in clickstream
        ],
        EVENTS_SCHEMA,
    )
    expected = [
        ("u#1", True, "", "home", 0.0, 0.0),
        ("u#2", True, "mail", "view", float(np.log(2)), 0.0),
    ]
    assert_rows(build_session_features(events).drop("session_start"), expected)
    assert_rows(score_sessions(events, START_DATE), [("u#2", True, 2 / 3)])
    assert score_sessions(create_df([], EVENTS_SCHEMA), START_DATE).isEmpty()

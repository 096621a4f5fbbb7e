"""User behaviour models: k-means segmentation and session purchase propensity."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from siltworks.functions.times import utc_day
from siltworks.operators.joins import lookup_join
from siltworks.operators.sessions import build_activity_spans, merge_spans, session_id
from siltworks.plans.warehouse.marts import PURCHASE
from siltworks.scratch import pin
from siltworks.session import map_concurrently

PROFILE_FEATURES = ("events", "sessions", "active_days", "purchases", "spend")

# k-means only converges to a local optimum, so fit it with several fixed seeds.
_SEEDS = (1, 2, 3)
_MIN_PARTITIONS = 4
_USERS_PER_PARTITION = 250_000

# Target-encoding smoothing: the weight of the overall conversion rate, as a number of sessions.
_PRIOR_SESSIONS = 20


def standardize_profiles(profiles: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return a `features` vector per `user_id`, the user count, and whether any feature has nonzero variance.

    Features are log-transformed, then standardized to zero mean and unit variance.
    """
    log_features = {name: log1p(greatest(name, lit(0))) for name in PROFILE_FEATURES}
    log_profiles = pin(
        profiles.select("user_id", *PROFILE_FEATURES).withColumns(log_features)
    )
    # Round away floating-point differences caused by summation order.
    means = array(*(F.round(avg(name), 9) for name in PROFILE_FEATURES))
    stddevs = array(*(F.round(stddev_pop(name), 9) for name in PROFILE_FEATURES))
    stats = log_profiles.agg(
        count("*").alias("users"), means.alias("means"), stddevs.alias("deviations")
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(PROFILE_FEATURES, stats.means, stats.deviations)
    ]
    vectors = log_profiles.select(
        "user_id", array_to_vector(array(*scaled)).alias("features")
    )
    return vectors, stats.users, any(stats.deviations)


def segment_users(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster standardized profiles with k-means and return each user's `segment` and `segment_size`."""
    vectors, n_users, has_variance = standardize_profiles(profiles)
    if not has_variance:
        return vectors.select(
            "user_id",
            lit(0).alias("segment"),
            lit(n_users).cast("bigint").alias("segment_size"),
        )
    # Seeded sampling depends on partitioning and row order, so derive both from the data alone.
    num_partitions = max(_MIN_PARTITIONS, n_users // _USERS_PER_PARTITION)
    vectors = pin(
        vectors.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment")
        for seed in _SEEDS
    ]
    models = map_concurrently(
        vectors.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    predictions = min(
        models, key=lambda model: round(model.summary.trainingCost / n_users, 9)
    ).transform(vectors)
    # Safe to broadcast: one row per segment.
    segment_sizes = broadcast(
        predictions.groupBy("segment").agg(count("*").alias("segment_size"))
    )
    return predictions.join(segment_sizes, "segment").select(
        "user_id", "segment", "segment_size"
    )


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's `purchased` label and the features available at session start.

    Features are the first event's `source` and type, and the log counts of the user's prior sessions
    with and without a purchase.
    """
    first_event = F.min(struct("ts", "event_id", "event", "source")).alias("first")
    purchased = bool_or(col("event") == PURCHASE).alias("purchased")
    spans = build_activity_spans(events, "user_id", "ts", [first_event, purchased])
    sessions = merge_spans(
        spans,
        "user_id",
        [F.min("first").alias("first"), bool_or("purchased").alias("purchased")],
    )
    prior_window = (
        Window.partitionBy("user_id")
        .orderBy("session_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_conversions = count_if("purchased").over(prior_window)
    return sessions.select(
        session_id("user_id"),
        "session_start",
        "purchased",
        coalesce("first.source", lit("")).alias("source"),
        col("first.event").alias("first_event"),
        log1p(prior_conversions).alias("bought_before"),
        log1p(col("session_no") - 1 - prior_conversions).alias("left_before"),
    )


def score_sessions(events: DataFrame, start: date) -> DataFrame:
    """Predict the purchase probability of each session on or after the UTC day `start`.

    Fits a logistic regression on the sessions before `start`. If the training set does not contain
    both classes, every session is scored with the smoothed conversion rate instead.
    """
    sessions = pin(build_session_features(events))
    is_train = utc_day(col("session_start")) < start
    train_count, positive_count = (
        sessions.filter(is_train).agg(count("*"), count_if("purchased")).first()
    )
    if positive_count in (0, train_count):
        smoothed_rate = lit((positive_count + 1) / (train_count + 2))
        return sessions.filter(~is_train).select(
            "session_id", "purchased", smoothed_rate.alias("score")
        )
    encoded = _with_entry_log_odds(
        sessions, sessions.filter(is_train), positive_count / train_count
    )
    features = ["entry_odds", "bought_before", "left_before"]
    training = encoded.filter(is_train).select(
        array_to_vector(array(*features)).alias("features"),
        col("purchased").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(pin(training))
    log_odds = model.intercept + sum(
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return encoded.filter(~is_train).select(
        "session_id", "purchased", (1 / (1 + exp(-log_odds))).alias("score")
    )


def _with_entry_log_odds(
    sessions: DataFrame, training: DataFrame, base_rate: float
) -> DataFrame:
    """Target-encode (`source`, `first_event`) as `entry_odds`, the log-odds of a purchase in `training`.

    Rare or unseen combinations are smoothed towards `base_rate`. The encoding is applied with a join,
    so it scales to any number of traffic sources.
    """
    join_keys = ["source", "first_event"]
    counts = training.groupBy(*join_keys).agg(
        count("*").alias("seen"), count_if("purchased").alias("bought")
    )
    rate = (zeroifnull("bought") + _PRIOR_SESSIONS * base_rate) / (
        zeroifnull("seen") + _PRIOR_SESSIONS
    )
    return lookup_join(sessions, counts, join_keys).withColumn(
        "entry_odds", log(rate / (1 - rate))
    )

"""Visitor analytics: identity resolution, cohort retention and purchase probability by page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    length,
    lit,
    substr,
    substring_index,
    trunc,
    when,
    zeroifnull,
)

from siltworks.functions.times import utc_day
from siltworks.operators.graphs import connected_components
from siltworks.operators.joins import lookup_join
from siltworks.operators.ordered import with_next_row
from siltworks.plans.warehouse.marts import PURCHASE
from siltworks.scratch import pin, pin_as_table


def build_retention_cohorts(events: DataFrame) -> DataFrame:
    """Return weekly active users and retention for each cohort, defined by week of first visit.

    Events are first reduced to distinct user-weeks, so each window partition has at most one row per week.
    """
    user_weeks = (
        events.dropna(subset=["user_id"])
        .select("user_id", trunc(utc_day(col("ts")), "week").alias("week"))
        .distinct()
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def resolve_visitor_identities(events: DataFrame) -> DataFrame:
    """Group users and devices that are linked by events, directly or transitively, into visitors.

    The visitor ID is the smallest node in the connected component, formatted as `device:...` or `user:...`.
    """
    user = concat(lit("user:"), "user_id")
    device = concat(lit("device:"), "device_id")
    # An event with only one identifier becomes a self-loop, so that the node still appears in the graph.
    edges = events.select(coalesce(user, device), coalesce(device, user)).dropna()
    nodes = pin(connected_components(edges)).withColumn(
        "kind", substring_index("node", ":", 1)
    )
    visitors = nodes.groupBy("component").agg(
        F.min("node").alias("visitor_id"),
        count_if(col("kind") == "user").alias("users"),
        count_if(col("kind") == "device").alias("devices"),
    )
    identifier = substr("node", length("kind") + 2)
    return lookup_join(nodes, visitors, ["component"]).select(
        "kind", identifier.alias("identifier"), "visitor_id", "users", "devices"
    )


def compute_page_purchase_probability(
    sessions: DataFrame, steps: int = 10
) -> DataFrame:
    """Return each page's visit count and the probability of a purchase within `steps` transitions.

    `sessions` contains events with a `session_id`. They are aggregated once into page-to-page
    transition counts; each step of the Markov chain is then a join over those counts.
    """
    page_events = sessions.select(
        "session_id", "ts", "event_id", "event", "page"
    ).dropna(subset=["session_id", "page"])
    events_with_next = with_next_row(
        page_events, ["session_id"], ["ts", "event_id"], ["event", "page"], "next"
    )
    next_is_purchase = col("next.event") == PURCHASE
    transitions = pin_as_table(
        events_with_next.filter(col("event") != PURCHASE)
        .groupBy("page", when(~next_is_purchase, col("next.page")).alias("next_page"))
        .agg(count("*").alias("moves"), count_if(next_is_purchase).alias("purchases"))
    ).rows

    def apply_markov_step(
        transition_counts: DataFrame, next_probability: Column
    ) -> DataFrame:
        probability = F.sum(col("purchases") + col("moves") * next_probability) / F.sum(
            "moves"
        )
        return transition_counts.groupBy("page").agg(
            F.sum("moves").alias("visits"), probability.alias("purchase_chance")
        )

    probabilities = apply_markov_step(transitions, lit(0.0))
    for _ in range(steps - 1):
        next_probabilities = probabilities.select(
            col("page").alias("next_page"), col("purchase_chance").alias("onward")
        )
        probabilities = apply_markov_step(
            lookup_join(transitions, next_probabilities, ["next_page"]),
            zeroifnull("onward"),
        )
    return probabilities

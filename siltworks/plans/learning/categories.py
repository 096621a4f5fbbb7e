"""Predict product categories from product names with multinomial naive Bayes.

The model is a word-count table joined to the tokenized names, so the vocabulary does not have to fit
on a single node. Per-category values are stored as arrays in `CATEGORIES` order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    regexp_extract_all,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from siltworks.functions.categories import CATEGORIES
from siltworks.functions.text import ascii_lower
from siltworks.operators.joins import lookup_join
from siltworks.scratch import pin

# Hold out one in five products from training for model evaluation.
HOLDOUT_DIVISOR = 5

_SMOOTHING = 0.1
# Sum log-probabilities as decimals so that predictions do not depend on summation order.
_DECIMAL_TYPE = "decimal(18,9)"


def label_product_names(products: DataFrame) -> DataFrame:
    """Return each product's `name` and `known_category` (null unless all its rows have the same valid category)."""
    category = coalesce(trim("category"), lit(""))
    label = when(
        (F.min(category) == F.max(category)) & F.min(category).isin(*CATEGORIES),
        F.min(category),
    )
    return (
        products.dropna(subset=["product_id"])
        .groupBy("product_id")
        .agg(
            label.alias("known_category"),
            coalesce(F.min("product_name"), lit("")).alias("name"),
        )
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's known category, predicted category and prediction confidence."""
    labelled = pin(label_product_names(products))
    training = labelled.filter(
        isnotnull("known_category") & (col("product_id") % HOLDOUT_DIVISOR != 0)
    )
    words = regexp_extract_all(ascii_lower(col("name")), lit(r"[\p{L}\p{N}]+"), 0)
    word_log_probs = _compute_word_log_probs(
        training.select("known_category", explode(words).alias("word"))
    )
    log_likelihoods = array(
        *(zeroifnull(F.sum(col("weights")[index])) for index in range(len(CATEGORIES)))
    )
    tokens = labelled.select(
        "product_id", "known_category", explode_outer(words).alias("word")
    )
    scored = (
        lookup_join(tokens, word_log_probs, ["word"])
        .groupBy("product_id", "known_category")
        .agg(log_likelihoods.alias("evidence"))
        .withColumn("examples", training.agg(_count_per_category()).scalar())
        .withColumn(
            "scores",
            zip_with(
                "evidence",
                "examples",
                lambda log_prob, count: log_prob + log(count + 1),
            ),
        )
    )
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    predicted = element_at(
        lit(list(CATEGORIES)), array_position("scores", max_score).cast("int")
    )
    return scored.select(
        "product_id",
        "known_category",
        predicted.alias("predicted_category"),
        (1 / normalizer).alias("confidence"),
    )


def _count_per_category() -> Column:
    return array(
        *(count_if(col("known_category") == category) for category in CATEGORIES)
    )


def _compute_word_log_probs(tokens: DataFrame) -> DataFrame:
    """Return the smoothed log-probability of each `word` given each category."""
    counts = tokens.groupBy("word").agg(_count_per_category().alias("counts"))
    totals = array(
        *(
            F.sum(col("counts")[index]) + _SMOOTHING * F.count("*")
            for index in range(len(CATEGORIES))
        )
    )
    log_probs = zip_with(
        "counts",
        "totals",
        lambda n, total: log((n + _SMOOTHING) / total).cast(_DECIMAL_TYPE),
    )
    return counts.withColumn("totals", counts.agg(totals).scalar()).select(
        "word", log_probs.alias("weights")
    )

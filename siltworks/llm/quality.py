"""Score document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from siltworks.llm.kneser_ney import DEFAULT_MAX_PASSES, train_model
from siltworks.llm.rows import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key_columns,
    select_as,
    unnest_row,
    nest_row,
)
from siltworks.operators.joins import broadcast_if_small, lookup_join
from siltworks.scratch import pin_as_table, workspace

# Quantiles are computed from a histogram of all documents, where each bin spans a 0.1% change in perplexity.
_BINS_PER_NAT = 1000


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.95,
    noise_margin: float = 6.0,
) -> DataFrame:
    """Return every row's `doc_id`, `lang`, `tokens`, `perplexity`, `tier`, `threshold` and `kept` flag.

    The model is trained on all documents whose `doc_id` is in `trusted_ids`. Each language's threshold
    is the given `quantile` of its trusted documents' perplexities, so the rejection rate depends on
    the corpus. Languages without trusted documents fall back to that quantile of all their documents.
    Perplexity is noisier for short texts, so the threshold is raised by `noise_margin / sqrt(tokens)`
    nats. `tier` is the document's perplexity tercile within its language: `head`, `middle` or `tail`.

    Texts are scored in full. A text that is null or has no words has null perplexity and is rejected.
    Tied perplexities are classified the same way, and a null language is treated as its own language.
    Rows that share an id are scored as one document; rows with a null id are scored per text. Other
    columns are ignored, and empty input produces no rows.
    """
    return _classify_documents(
        docs, trusted_ids, quantile, noise_margin, DEFAULT_MAX_PASSES
    ).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.95,
    noise_margin: float = 6.0,
    most_passes: int = DEFAULT_MAX_PASSES,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, preserving all input columns.

    Lowering `most_passes` reduces runtime and increases disk usage without changing the result.
    """
    join_keys = [*DOCUMENT_KEY, "lang"]
    rejected = pin_as_table(
        _classify_documents(docs, trusted_ids, quantile, noise_margin, most_passes)
        .filter("not kept")
        .select(*join_keys)
    )
    nested = nest_row(docs, **document_key_columns(), lang=col("lang"))
    return unnest_row(
        lookup_join(nested, broadcast_if_small(*rejected), join_keys, "left_anti")
    )


def compute_language_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return perplexity cutoffs per `lang`: `head_end` and `middle_end` over all rows, `typical` over `trusted` rows.

    Each cutoff is the upper bound of the first histogram bin whose cumulative fraction reaches its quantile.
    """
    bin_index = ceil(log("perplexity") * _BINS_PER_NAT).alias("step")
    counts = [count("*").alias("all"), count_if("trusted").alias("trusted")]
    histogram = (
        scores.dropna(subset=["perplexity"]).groupBy("lang", bin_index).agg(*counts)
    )
    lang_window = Window.partitionBy("lang")
    cdf = histogram.withColumns(
        {
            name: try_divide(
                F.sum(name).over(lang_window.orderBy("step")),
                F.sum(name).over(lang_window),
            )
            for name in ("all", "trusted")
        }
    )

    def get_cutoff(cdf_col: str, fraction: float) -> Column:
        return exp(F.min(when(col(cdf_col) >= fraction, col("step"))) / _BINS_PER_NAT)

    return cdf.groupBy("lang").agg(
        get_cutoff("all", 1 / 3).alias("head_end"),
        get_cutoff("all", 2 / 3).alias("middle_end"),
        coalesce(get_cutoff("trusted", quantile), get_cutoff("all", quantile)).alias(
            "typical"
        ),
    )


def _classify_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float,
    noise_margin: float,
    most_passes: int,
) -> DataFrame:
    keyed_docs = select_as(
        docs, **document_key_columns(), lang=col("lang"), text=col("text")
    )
    # The regex decodes the whole text on every pass; checking the first character almost always short-circuits it.
    has_word = (F.ascii("text") > 0x20) | col("text").rlike(WORD_PATTERN)
    keyed_docs = keyed_docs.withColumn("key", when(has_word, coalesce(*DOCUMENT_KEY)))
    nonblank_docs = keyed_docs.dropna(subset=["key"])
    with workspace(docs.sparkSession) as work:
        trusted = broadcast_if_small(
            *work.store(trusted_ids.select("doc_id").dropna().distinct())
        )
        model = train_model(nonblank_docs.join(trusted, "doc_id", "left_semi"))
        scores = lookup_join(
            keyed_docs.drop("text"),
            model.perplexities(nonblank_docs, most_passes),
            ["key"],
        )
        flagged = scores.join(
            trusted.withColumn("trusted", lit(True)), "doc_id", "left"
        )
        scores = pin_as_table(flagged.drop("key")).rows
    perplexity = col("perplexity")
    threshold = col("typical") * exp(noise_margin / sqrt("tokens"))
    tier = when(perplexity <= col("head_end"), "head").when(
        perplexity <= col("middle_end"), "middle"
    )
    return lookup_join(
        scores,
        pin_as_table(compute_language_quantiles(scores, quantile)).rows,
        ["lang"],
    ).select(
        *DOCUMENT_KEY,
        "lang",
        coalesce("tokens", lit(0)).alias("tokens"),
        perplexity,
        tier.when(perplexity.isNotNull(), "tail").alias("tier"),
        threshold.alias("threshold"),
        coalesce(perplexity <= threshold, lit(False)).alias("kept"),
    )

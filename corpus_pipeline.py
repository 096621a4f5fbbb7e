"""Five-stage pipeline from raw documents to packed training sequences. Each stage materializes its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from siltworks.llm.line_dedup import remove_duplicate_lines
from siltworks.llm.mixing import plan_mix
from siltworks.llm.near_dedup import drop_near_duplicates
from siltworks.llm.quality import drop_low_quality
from siltworks.llm.queries import (
    build_packed_pieces,
    read_corpus,
    repeating_weights,
    read_trusted_ids,
)
from siltworks.llm.rows import WORD_PATTERN, unnest_row, nest_row
from siltworks.scratch import pin_as_table

# Later stages already need disk space for several copies of the corpus. Scoring uses it to scan the text fewer times.
_MAX_SCORING_PASSES = 4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with much higher perplexity than trusted documents in the same language."""
    return drop_low_quality(
        docs, read_trusted_ids(spark, sf_dir), most_passes=_MAX_SCORING_PASSES
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. Drop a document only if the removal leaves it with no words."""
    deduped = remove_duplicate_lines(
        nest_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    unchanged = size("removed_lines") == 0
    n_chars = when(unchanged, col("row.n_chars")).otherwise(length("text"))
    return unnest_row(
        deduped.filter(unchanged | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (at least 80 percent similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 5, 2, 1. A document appears up to three times with the same id."""
    return plan_mix(docs, repeating_weights).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the segments of the packed 2048-token sequences, with their ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each output is written to shared storage and read back.

    See each stage's operator for how it handles nulls, duplicate rows, extra columns and empty tables.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_table(stage(spark, docs, sf_dir)).rows
    return docs

"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and processes its input tables in full."""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, when

from siltworks.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    sharding,
    toxicity,
)
from siltworks.llm.url_filters import (
    classify_urls,
    build_site_rules,
    build_wildcard_rules,
)
from siltworks.operators.frames import summary_frame
from siltworks.sources.tables import repartition_for_parsing

# Manually curated site rules, as (host, path, verdict).
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# URL patterns for gambling, pornography, spam and account pages, blocked when no site rule matches.
BLOCKED_PATTERNS = [
    "^bets^",
    "^casino^",
    "^porn^",
    "^xxx^",
    "^spam^",
    "/wp-admin/",
    "/login.*",
    "/tag/*/page/",
]

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_corpus(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences; each piece includes its `ids` and their checksum, `ids_crc32`.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    pieces = packing.pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )
    layout_cols = ["doc_tokens", "sequence_id", "offset", "curve_key", "doc_position"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *layout_cols,
        "ids",
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_corpus(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on trusted documents, and apply per-language thresholds."""
    return quality.score_quality(
        _read_repartitioned_documents(spark, data_dir),
        read_trusted_ids(spark, data_dir),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, reporting the deciding site `rule` or, failing that, the blocked `pattern`."""
    sites = summary_frame(spark, SITE_RULES, "host string, path string, verdict string")
    patterns = summary_frame(
        spark,
        [(text, "block") for text in BLOCKED_PATTERNS],
        "pattern string, verdict string",
    )
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, build_site_rules(sites).union(build_wildcard_rules(patterns))
    )
    site_rule, wildcard_rule = (
        when(col("rule_kind") == kind, col("rule")) for kind in ("site", "wildcard")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        wildcard_rule.alias("pattern"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of eight shards by id, and report its assignment if a ninth shard were added."""
    content = coalesce("text", lit("")).cast("binary")
    digests = {
        "size": octet_length(content).cast("bigint") + 1,
        "text_crc32": crc32(content),
    }
    docs = (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", "text")
        .withColumns(digests)
    )
    sharded = sharding.assign_shards(
        docs, "doc_id", sharding.uniform_shard_weights(NUM_SHARDS), ties=list(digests)
    )
    scaled_out_shard = sharding.rendezvous_shard(
        col("doc_id"), sharding.uniform_shard_weights(NUM_SHARDS + 1)
    )
    # The input digests only break ties between equal ids. The output digests are recomputed from the sharded text.
    result = sharded.withColumns(
        {**digests, "law": lit("key"), "grown_shard": scaled_out_shard}
    )
    return result.select("doc_id", *digests, "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's contribution to a mix with cycling weights 5, 2, 1 and at most three repeats per document."""
    docs = _read_repartitioned_documents(spark, data_dir).select(
        "doc_id", "text", "source"
    )
    return mixing.plan_mix(docs, repeating_weights).delivered(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity over three-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=3, percent=85)
    return near_dedup.find_near_duplicates(
        _read_repartitioned_documents(spark, data_dir), config
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents, keeping similar ones adjacent, and return the position of each piece."""
    return build_packed_pieces(
        _read_repartitioned_documents(spark, data_dir), tokenizer_dir
    ).drop("ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return line_dedup.remove_duplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the toxicity labels and grade every document from 0 (harmless) to 3 (severe)."""
    docs = _read_repartitioned_documents(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = toxicity.fit_severity(
        toxicity.collect_examples(docs, labels).graded_by_markers()
    )
    return toxicity.grade_toxicity(docs, model)

"""Context managers that temporarily override the Arrow batch size and Parquet dictionary encoding."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from siltworks.llm.words import BATCH_BYTES

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_DICTIONARY_CONF = "parquet.enable.dictionary"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to the size a Python worker processes at once, for jobs run inside the context.

    The default batch size is up to 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    # Leave headroom: a batch includes the row that exceeds the limit and should still be processed as one chunk.
    spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES * 15 // 16)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


@contextmanager
def without_dictionaries(spark: SparkSession, *columns: str) -> Iterator[None]:
    """Disable Parquet dictionary encoding for the given high-cardinality columns in tables written inside the context.

    By default, the writer builds a dictionary per column in every file, only to fall back to plain encoding.
    """
    conf_keys = [f"{_PARQUET_DICTIONARY_CONF}#{column}" for column in columns]
    conf_keys = [key for key in conf_keys if spark.conf.get(key, None) is None]
    for key in conf_keys:
        spark.conf.set(key, "false")
    try:
        yield
    finally:
        for key in conf_keys:
            spark.conf.unset(key)

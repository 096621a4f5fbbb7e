"""Helpers for starting streaming jobs and backfilling them from stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from siltworks.operators.frames import empty_frame
from siltworks.scratch import pin, create_scratch_folder
from siltworks.sources.day_table import Batch
from siltworks.sources.files import Location

# A job builds a writer from a streaming DataFrame; the caller sets the checkpoint location and trigger.
Job = Callable[[DataFrame], DataStreamWriter]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STREAM_START_LOCK = RLock()


def watch(spark: SparkSession, input_dir: str, schema: StructType | str) -> DataFrame:
    """Stream rows from Parquet files arriving in `input_dir` or its subdirectories."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def start(
    job: Job, stream_df: DataFrame, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume `job` from `checkpoint_dir`. Without a trigger `interval`, process available data and stop.

    The jobs accept arbitrarily late events, so there is no watermark to evict state. Unless the session
    configures a state store provider, RocksDB is used so that state is bounded by disk rather than heap.
    """
    writer = job(stream_df).option("checkpointLocation", checkpoint_dir)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with _temporary_conf(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB),
    ):
        return writer.start()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value while a starting query clones the session."""
    with _STREAM_START_LOCK:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def identify_micro_batch(batch_df: DataFrame, batch_id: int) -> Batch:
    """Identify a micro-batch by its batch ID and query ID.

    The query ID is stable for the lifetime of the checkpoint, so a table can reject writes from other queries.
    """
    return Batch(
        "stream",
        batch_id,
        batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
    )


def materialize_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize a stateful stream's micro-batch once and return it as a DataFrame bound to `spark`.

    The stream's own session has adaptive query execution disabled, and with it skew join handling.
    A union inherits the session of its left side.
    """
    return empty_frame(spark, batch_df.schema.toDDL()).union(pin(batch_df))


def backfill(job: Job, df: DataFrame, order_col: str, num_batches: int = 3) -> None:
    """Backfill a job from a stored table in roughly equal batches, ordered by the numeric column `order_col`.

    Each batch is moved into the stream's input directory, and the job restarts from its checkpoint to process it.
    """
    spark = df.sparkSession
    replay_dir = Location(spark, create_scratch_folder(spark, "replay"))
    staging_dir = replay_dir / "waiting"
    input_dir = replay_dir / "inbox"
    bounds = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((col(order_col) > bound).cast("int") for bound in bounds), lit(0)
    )
    df.withColumn("batch", format_string("%06d", batch_index)).write.partitionBy(
        "batch"
    ).parquet(staging_dir.path)
    input_dir.create()
    # Each state partition has its own state store, and they are not coalesced for small inputs.
    max_partitions = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    state_partitions = min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))

    def process_available_data() -> None:
        with _temporary_conf(spark, _SHUFFLE_PARTITIONS_KEY, state_partitions):
            query = start(
                job,
                watch(spark, input_dir.path, df.schema),
                (replay_dir / "checkpoint").path,
            )
        query.awaitTermination()

    batch_dirs = [name for name in staging_dir.names() if name.startswith("batch=")]
    for name in batch_dirs:
        (staging_dir / name).move_to(input_dir / name)
        process_available_data()
    if not batch_dirs:
        process_available_data()

"""Intermediate results, materialized in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from siltworks.session import HeapTrimmer, is_local_mode
from siltworks.sources.files import Location

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HEAP_TRIMMER = HeapTrimmer()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the directory configured in `spark.checkpoint.dir`, which is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="siltworks-")
        )
    return configured_dir or context.getCheckpointDir()


def _generate_scratch_location(spark: SparkSession, label: str) -> Location:
    return Location(spark, get_checkpoint_folder(spark)) / f"{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder in the checkpoint directory. It is deleted when the application exits."""
    folder = _generate_scratch_location(spark, label)
    folder.create_temporary()
    return folder.path


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint so that a plan can reuse it without recomputation."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


class MaterializedResult(NamedTuple):
    """A materialized DataFrame and its total or conditional row count."""

    rows: DataFrame
    counted: int


def pin_as_table(df: DataFrame, counting: Column | None = None) -> MaterializedResult:
    """Materialize `df` as a Parquet table and count its rows, or only those matching `counting`.

    A checkpoint inherits the size estimate of its plan, whereas files report their actual size. That
    lets the planner recognize small results up front, and it prevents iterative joins from
    inflating the estimate until planning stalls.
    """
    return _written(
        df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows", counting
    )


def _written(df: DataFrame, folder: str, counting: Column | None) -> MaterializedResult:
    observation = Observation()
    row_count = count("*") if counting is None else count_if(counting)
    df.observe(observation, row_count.alias("rows")).write.parquet(
        folder, compression="zstd"
    )
    _HEAP_TRIMMER.trim(df.sparkSession)
    return MaterializedResult(
        df.sparkSession.read.schema(df.schema).parquet(folder), observation.get["rows"]
    )


@dataclass(frozen=True)
class Workspace:
    """A folder for temporary tables that a job needs only until it has written its output; see `workspace`."""

    folder: Location

    def store(
        self, df: DataFrame, counting: Column | None = None
    ) -> MaterializedResult:
        """Materialize `df` like `pin_as_table`, but only for the lifetime of the workspace."""
        return _written(df, (self.folder / uuid.uuid4().hex).path, counting)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a temporary workspace so that disk space used by a job's early steps is freed for later ones.

    Inside the block, Spark deletes each step's shuffle files as soon as the step finishes. The
    workspace's tables are deleted when the block exits.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with _generate_scratch_location(spark, "work").temporary() as folder:
            yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)

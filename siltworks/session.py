"""Spark session creation, driver memory management and concurrent job execution."""

import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache, wraps
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the jobs also run on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 10

# Minimum interval between memory trims, as a multiple of the previous trim's duration.
_WORK_TO_GC_PAUSE_RATIO = 15

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("siltworks").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@dataclass
class HeapTrimmer:
    """Prevents a multi-step job from filling the driver heap with plans and broadcasts from finished steps.

    Spark frees a broadcast only after garbage collection finds it unreferenced, and triggers GC every
    30 minutes. In between, the JVM would grow its heap to the limit, however little of it is in use.
    """

    due: float = float("-inf")

    def trim(self, spark: SparkSession) -> None:
        """Release unused native memory, and run GC if the heap exceeds half its limit. No-op in local mode."""
        start_time = time.monotonic()
        if start_time < self.due or is_local_mode(spark):
            return
        runtime = spark._jvm.java.lang.Runtime.getRuntime()
        if 2 * runtime.totalMemory() > runtime.maxMemory():
            runtime.gc()
        trim_native_memory(spark)
        end_time = time.monotonic()
        self.due = end_time + _WORK_TO_GC_PAUSE_RATIO * (end_time - start_time)


def trim_native_memory(spark: SparkSession) -> bool:
    """Release freed off-heap memory to the OS and return whether the JVM supports this operation."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    try:
        arguments = new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Py4J can resolve the method only through its public interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JError:
        return False
    return True


def built_once(build: Callable[..., R]) -> Callable[..., R]:
    """Cache the column expressions that a function builds for the lifetime of their Spark context.

    A large expression takes hundreds of JVM calls, which a streaming query would repeat for every micro-batch.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small tables do not leave the cluster idle.

    Results preserve the order of `items`. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

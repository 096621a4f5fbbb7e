"""Broadcast a model of bounded size so each worker receives it only once."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast `value`. Unlike a plain broadcast, this also works on executors that cannot import this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

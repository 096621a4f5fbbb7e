"""Ordered funnel analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from siltworks.operators.frames import union_all
from siltworks.operators.joins import lookup_join
from siltworks.scratch import pin


def compute_funnel_steps(
    events: DataFrame,
    keys: Sequence[str],
    type_col: str,
    time_col: str,
    steps: Sequence[str],
) -> DataFrame:
    """Return `keys`, `step_no` (1-based) and `reached_at` for every step that a key reaches.

    The first step is reached at the earliest event of its type, and each later one at the earliest
    event of its type strictly after the previous step. Each step uses a join and a partially
    aggregated minimum, so a key's events are never collected or sorted. `events` is scanned once per step.
    """
    step_dfs: list[DataFrame] = []
    for step in steps:
        candidates = events.filter(col(type_col) == step).select(*keys, time_col)
        if step_dfs:
            step_dfs[-1] = pin(step_dfs[-1])
            candidates = lookup_join(candidates, step_dfs[-1], keys, "inner").filter(
                col(time_col) > col("reached_at")
            )
        step_dfs.append(
            candidates.groupBy(*keys).agg(F.min(time_col).alias("reached_at"))
        )
    return union_all(
        df.withColumn("step_no", lit(step_no))
        for step_no, df in enumerate(step_dfs, start=1)
    )

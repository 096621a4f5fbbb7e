"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from siltworks.llm.batches import small_batches
from siltworks.llm.words import BATCH_BYTES


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    texts = spark.range(0, 3000, numPartitions=1).selectExpr("rpad(id, 4000) as text")

    def get_max_batch_bytes():
        sizes = texts.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )
        return max(row.n for row in sizes.collect())

    with small_batches(spark):
        assert get_max_batch_bytes() <= BATCH_BYTES
    assert get_max_batch_bytes() > 2 * BATCH_BYTES

"""Pack small numeric records into array columns, so Spark only has to group one row per batch and `bucket`."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, shiftright

from siltworks.llm.words import find_runs

Batches = Iterator[pa.RecordBatch]
Records = dict[str, np.ndarray]


def bucket_schema(**types: str) -> str:
    """Return the output schema of `bucket_records` for the given column types."""
    return ", ".join(
        [
            "bucket int",
            *(f"{name} array<{data_type}>" for name, data_type in types.items()),
        ]
    )


def bucket_records(
    hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition records into `num_buckets` buckets by their `hashes` and return one row per non-empty bucket."""
    bucket_ids = (hashes >> 1).astype(np.uint32)
    bucket_ids = (bucket_ids - bucket_ids // num_buckets * num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_arrays}
    )


def group_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Aggregate flat rows of non-null numbers into one row per bucket, using the first column as the hash."""
    bucket_id = shiftright(df.columns[0], 1).bitwiseAND(2**32 - 1) % num_buckets
    bucketed = df.withColumn("bucket", bucket_id.cast("int")).repartition("bucket")
    return bucketed.groupBy("bucket").agg(
        *(collect_list(name).alias(name) for name in df.columns)
    )


def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> Records:
    """Convert a flat Arrow table or batch to NumPy arrays, keyed by column name."""
    return {name: table[name].to_numpy() for name in table.column_names}


def records(bucket: pa.Table) -> Records:
    """Flatten a bucket's array columns into NumPy arrays, keyed by column name."""
    return {
        name: pc.list_flatten(bucket[name]).to_numpy()
        for name in bucket.column_names
        if name != "bucket"
    }


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as integers in order of first occurrence. Return each key's code and each code's first index."""
    codes, _ = pd.factorize(keys)
    return codes, find_runs(np.maximum.accumulate(codes))[0]


def find_first_indices(
    keys: np.ndarray | pd.Index, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the first index of each lookup key in `keys`, or -1. A `pd.Index` reuses its hash table across calls."""
    index = keys if isinstance(keys, pd.Index) else pd.Index(keys)
    if index.is_unique:
        return index.get_indexer(lookup_keys)
    first_indices = np.flatnonzero(~index.duplicated())
    return np.append(first_indices, -1)[index[first_indices].get_indexer(lookup_keys)]

"""Test that rendezvous hashing sizes shards by weight and minimizes data movement when resharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import repeat

from siltworks.llm import queries
from siltworks.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_records,
    write_shards,
)
from tests.helpers import assert_rows, get_executed_plan, collect_rows
from tests.llm.corpora import documents, with_conflicting_columns


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_slots_are_contiguous(spark):
    rows = assign_shards(spark.range(20_000), "id", {0: 1, 1: 3, 7: 6}).collect()
    shard_fractions = {
        shard: count / len(rows)
        for shard, count in Counter(row.shard for row in rows).items()
    }
    assert shard_fractions == pytest.approx({0: 0.1, 1: 0.3, 7: 0.6}, abs=0.015)
    assert_contiguous_slots(rows)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    df = spark.range(18_000)
    base_weights = uniform_shard_weights(8)
    moved_on_add = find_moved_records(
        df, "id", base_weights, uniform_shard_weights(9)
    ).collect()
    assert {row.to_shard for row in moved_on_add} == {8} and len(
        moved_on_add
    ) == pytest.approx(2000, rel=0.1)
    moved_on_remove = find_moved_records(
        df, "id", base_weights, {shard: 1 for shard in base_weights if shard != 3}
    ).collect()
    assert {row.from_shard for row in moved_on_remove} == {3}
    assert {
        row.to_shard
        for row in find_moved_records(
            df, "id", base_weights, base_weights | {5: 2}
        ).collect()
    } == {5}


def test_assignments_are_independent_of_partitioning_and_integer_width(spark, settings):
    expected = collect_rows(
        assign_shards(spark.range(500), "id", uniform_shard_weights(4))
    )
    settings({"spark.sql.shuffle.partitions": "37"})
    int_ids_df = spark.range(500).selectExpr("int(id) as id").repartition(3)
    assert_rows(assign_shards(int_ids_df, "id", uniform_shard_weights(4)), expected)


def test_manifest_handles_edge_case_documents(spark, stored):
    texts = [
        (1, None),
        (2, ""),
        (3, "é" * 500_000),
        (None, "a"),
        (None, "b"),
        (4, "x"),
        (4, "x"),
        (4, "y"),
    ]
    manifest_df = queries.document_shards(
        spark, stored(documents=with_conflicting_columns(documents(texts)))
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    ]
    assert_rows(manifest_df.select("doc_id", "size", "text_crc32", "law"), expected)
    rows = manifest_df.collect()
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 5
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert "Python" not in get_executed_plan(manifest_df)


def test_checksums_are_computed_from_sharded_text(spark, stored, monkeypatch):
    def assign_shards_and_repeat_text(*args, **kwargs):
        return assign_shards(*args, **kwargs).withColumn("text", repeat("text", 2))

    monkeypatch.setattr(
        queries.sharding, "assign_shards", assign_shards_and_repeat_text
    )
    manifest_df = queries.document_shards(
        spark, stored(documents=documents([(1, "ab")]))
    )
    assert_rows(manifest_df.select("size", "text_crc32"), [(5, zlib.crc32(b"abab"))])


def test_write_shards_preserves_all_records(spark, tmp_path):
    docs_df = documents((doc_id, f"text {doc_id}") for doc_id in range(50))
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df).withColumnRenamed("lang", "shard"),
        "doc_id",
        uniform_shard_weights(2),
    )
    write_shards(sharded_df, str(tmp_path / "out"), records_per_part=10)
    columns = ["doc_id", "text", "row", "shard", "slot"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select(columns),
        collect_rows(sharded_df.select(columns)),
    )


def test_empty_table_and_invalid_weights(spark):
    assert assign_shards(documents([]), "doc_id", uniform_shard_weights(2)).isEmpty()
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            assign_shards(documents([]), "doc_id", weights)

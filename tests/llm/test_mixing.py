"""Tests for source targets, shard quota allocation and the mixed corpus."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from siltworks.llm import queries
from siltworks.llm.mixing import plan_mix, compute_shard_quotas, compute_source_targets
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns, split_words


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_source_targets([100, 100, 200], [5, 2, 1], 400, 3) == [250, 100, 50]
    assert compute_source_targets([10, 100, 890], [5, 2, 1], 1000, 3) == [30, 300, 670]
    assert compute_source_targets([0, 10, 10], [5, 0, 1], 100, 3) == [0, 0, 30]
    with pytest.raises(ValueError):
        compute_source_targets([1], [-1], 1, 3)


def test_allocates_exact_quotas_across_balanced_shards():
    quotas = np.array([700, 0, 1, 299])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_quotas(quotas, 7, shard, seed=1) for shard in range(7))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert set(counts.sum(axis=1)) == {142, 143}


def test_shard_count_has_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 10, 4, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.12)


def test_source_totals_are_within_half_a_document_of_targets(spark, corpus_dir):
    docs = queries.read_corpus(spark, corpus_dir, "documents").collect()
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in source_rows}
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)


def test_edge_case_documents(spark, stored):
    rows = [
        (1, "a b", "en", "B"),
        (1, "a b", "en", "B"),
        (2, None, "en", "B"),
        (3, " \n", None, "a"),
    ]
    rows += [(None, "c", "en", "é"), (4, "d " * 100_000, "en", None)]
    usage = queries.source_mix(
        spark, stored(documents=with_conflicting_columns(documents(rows)))
    )
    expected = [(1, 2, 4, 12.0, 6)] * 2 + [
        (2, 0, 4, 12.0, 0),
        (3, 0, 0, 0.0, 0),
        (None, 1, 1, 3.0, 3),
    ]
    assert_rows(
        usage.drop("source", "shards"),
        [*expected, (4, 100_000, 100_000, 99_990.0, 100_000)],
    )


def test_mixed_corpus_matches_plan_regardless_of_input_partitioning(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (doc_id, prose(doc_id, rng.randint(1, 30)), "en", rng.choice("aabc"))
        for doc_id in range(400)
    ]
    docs = with_conflicting_columns(documents(rows))
    mix_options = {
        "weights": {"a": 1, "b": 3},
        "share": 0.8,
        "shards": 5,
        "block_words": 40,
    }
    plan = plan_mix(docs, **mix_options)
    mixed = plan.apply(docs)
    assert mixed.columns == docs.columns
    actual = collect_rows(mixed.select("doc_id", spark_partition_id(), "source"))
    expected = [
        (row.doc_id, shard, row.source)
        for row in plan.usage().collect()
        for shard in row.shards
    ]
    assert Counter(actual) == Counter(expected)
    assert {(shard, source) for _, shard, source in actual} == {
        (shard, name) for shard in range(5) for name in "ab"
    }
    repartitioned_mix = plan_mix(docs.repartition(3), **mix_options).apply(
        docs.repartition(2)
    )
    assert (
        collect_rows(repartitioned_mix.select("doc_id", spark_partition_id(), "source"))
        == actual
    )


def test_actual_usage_matches_planned_usage(spark):
    docs = documents(
        (doc_id % 30, prose(doc_id % 30, doc_id % 5), "en", "abc"[doc_id % 3])
        for doc_id in range(40)
    )
    plan = plan_mix(docs, queries.repeating_weights, block_words=4)
    assert_rows(plan.delivered(docs), collect_rows(plan.usage()))


def test_sampled_word_counts_are_computed_from_mixed_output(spark, stored, monkeypatch):
    original_apply = queries.mixing.MixPlan.apply
    monkeypatch.setattr(
        queries.mixing.MixPlan,
        "apply",
        lambda plan, docs: original_apply(plan, docs).filter("doc_id != 2"),
    )
    usage = queries.source_mix(
        spark, stored(documents=documents([(1, "a b"), (2, "c d e")]))
    )
    assert_rows(usage.select("doc_id", "taken"), [(1, 2), (2, 0)])


def test_empty_table(spark):
    plan = plan_mix(documents([]), queries.repeating_weights)
    assert plan.usage().isEmpty() and plan.apply(documents([])).isEmpty()

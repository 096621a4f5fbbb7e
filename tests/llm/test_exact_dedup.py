"""Tests for exact deduplication on the broadcast and shuffle paths."""

from hashlib import sha256

import pytest

from siltworks.llm import duckdb_sql, queries
from siltworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.helpers import assert_matches_sql, assert_rows, get_executed_plan
from tests.llm.corpora import documents, connect_duckdb_table, with_conflicting_columns

LONG_TEXT = "word " * 300_000
TEXTS = [
    *[
        (5, "a b"),
        (3, "a \t\r\n b"),
        (3, "a \t\r\n b"),
        (None, "a\x0bb"),
        (9, "a\x0cb"),
    ],
    *[
        (1, " a b"),
        (2, "a\u00a0b"),
        (4, "A b"),
        (7, None),
        (6, ""),
        (10, LONG_TEXT + "x"),
        (11, LONG_TEXT + "y"),
    ],
]


def test_exact_duplicates_match_sql(spark, corpus_dir):
    duplicates = queries.exact_duplicates(spark, corpus_dir)
    assert_matches_sql(
        duplicates,
        connect_duckdb_table(corpus_dir, "documents"),
        duckdb_sql.EXACT_DUPLICATES_SQL,
    )
    assert "Python" not in get_executed_plan(duplicates)


@pytest.mark.parametrize("heavy_share", [1e-4, 0.3, 1.0])
def test_broadcast_and_shuffle_paths_return_same_results(spark, heavy_share):
    def make_row(doc_id, keep_id, group_size, is_kept, text):
        return doc_id, keep_id, group_size, is_kept, sha256(text.encode()).hexdigest()

    expected = [
        make_row(3, 3, 5, True, "a b"),
        *(make_row(doc_id, 3, 5, False, "a b") for doc_id in (3, 5, 9, None)),
        *(
            make_row(doc_id, doc_id, 1, True, text)
            for doc_id, text in TEXTS
            if doc_id in (1, 2, 4, 10, 11)
        ),
        make_row(6, 6, 2, True, ""),
        make_row(7, 6, 2, False, ""),
    ]
    assert_rows(
        find_exact_duplicates(with_conflicting_columns(documents(TEXTS)), heavy_share),
        expected,
    )


def test_finds_all_heavy_hitters_among_rare_digests(spark):
    digest_expr = "case when id % 3 = 1 then 'hot' when id % 30 = 2 then 'warm' else string(id) end as text_sha256"
    digests = spark.range(0, 30_000, numPartitions=7).selectExpr(
        "id as doc_id", digest_expr
    )
    assert_rows(
        find_heavy_hitters(digests, 30_000, 0.02),
        [("hot", 1, 10_000), ("warm", 2, 1000)],
    )


def test_drop_exact_duplicates_preserves_columns(spark):
    docs = with_conflicting_columns(documents(TEXTS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 2, 3, 4, 6, 10, 11]


def test_empty_table(spark):
    assert (
        find_exact_duplicates(documents([])).isEmpty()
        and drop_exact_duplicates(documents([])).isEmpty()
    )

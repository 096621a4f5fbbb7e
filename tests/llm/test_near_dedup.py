"""Tests for near-duplicate detection against a brute-force reference, and for the sketch prefilter."""

import random
from itertools import combinations

import numpy as np
import pytest

from siltworks.llm import duckdb_sql, queries
from siltworks.llm.near_dedup import (
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    SimilarityConfig,
    drop_near_duplicates,
    minhash_samples,
    find_near_duplicates,
    odd_sketch,
)
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    documents,
    connect_duckdb_table,
    replace_random_words,
    find_connected_components,
    prose,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_dedup(texts, similarity):
    def get_shingles(text):
        words = split_words(text.encode().lower().decode())
        width = similarity.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = dict(enumerate(map(get_shingles, texts)))
    edges = [
        (i, j)
        for i, j in combinations(shingles, 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j])
        >= similarity.percent * len(shingles[i] | shingles[j])
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(shingles, edges).items()
    ]


def test_clusters_match_sql(spark, corpus_dir):
    clusters = queries.near_duplicates(spark, corpus_dir)
    assert_matches_sql(
        clusters,
        connect_duckdb_table(corpus_dir, "documents"),
        duckdb_sql.NEAR_DUPLICATES_SQL,
    )


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, at_scale):
    rng = random.Random(5)
    texts = [
        replace_random_words(prose(0, 150), rng.randint(0, 6), seed)
        for seed in range(150)
    ]
    chain = [prose(1, 150)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 3, step))
    at_threshold = [prose(2, 19), prose(2, 22), prose(3, 18), prose(3, 21)]
    texts += [
        *chain,
        *at_threshold,
        "One Two",
        "one\ttwo",
        "one",
        "É",
        "é",
        "",
        " ",
        *map(prose, range(10, 30)),
    ]
    rng.shuffle(texts)
    similarity = SimilarityConfig(3, 85)
    assert_rows(
        find_near_duplicates(documents(enumerate(texts)), similarity, tile_nodes=12),
        brute_force_near_dedup(texts, similarity),
    )


def test_edge_case_documents(spark):
    long_text = prose(1, 60_000)
    rows = [
        (1, None),
        (2, None),
        (3, long_text),
        (4, long_text + " end"),
        (5, long_text[:100_000] + prose(2, 40_000)),
    ]
    rows += [(None, "a b"), (7, "A B"), (7, "A B"), (None, "alone")]
    docs = with_conflicting_columns(documents(rows))
    expected = [(1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True)]
    expected += [(None, 7, False), (7, 7, True), (7, 7, True), (None, None, True)]
    assert_rows(find_near_duplicates(docs).drop("n_shingles"), expected)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(deduped.select("doc_id"), [(1,), (2,), (3,), (5,), (7,), (None,)])


def test_sketches_estimate_high_similarity_and_retain_pairs_at_threshold():
    rng = np.random.default_rng(1)

    def sample_hamming_distance(overlap: int) -> int:
        values = rng.integers(2**64, size=1000, dtype=np.uint64)
        left, right = (
            int.from_bytes(odd_sketch(minhash_samples(hashes)))
            for hashes in (values, values[:overlap])
        )
        return (left ^ right).bit_count()

    distances = {
        overlap: np.array([sample_hamming_distance(overlap) for _ in range(200)])
        for overlap in (600, 850, 950)
    }
    estimates = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        1 - 2 * distances[950] / SKETCH_BITS
    )
    assert (
        estimates.mean() == pytest.approx(0.95, abs=0.005) and estimates.std() < 0.015
    )
    assert (
        distances[850].max()
        <= SimilarityConfig(3, 85).sketch_radius()
        < distances[600].min()
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents([])).isEmpty()

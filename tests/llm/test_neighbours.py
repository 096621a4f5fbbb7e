"""Tests for multi-index nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from siltworks.llm import queries
from siltworks.llm.neighbours import (
    build_index,
    iter_cells_by_distance,
    find_nearest_neighbours,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    neighbours = []
    for query_id in query_ids:
        candidate_ids = unit_vectors.keys() - {query_id}
        scored = sorted(
            (-math.fsum(unit_vectors[vec_id] * unit_vectors[query_id]), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def test_iterates_all_cells_in_order_of_summed_distance():
    first_distances, second_distances = np.random.default_rng(1).random((2, 9))
    assert (
        list(iter_cells_by_distance(first_distances, second_distances))
        == np.argsort(np.add.outer(first_distances, second_distances).ravel()).tolist()
    )


def test_recall_and_exact_scores(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    vectors = dict(
        queries.read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_embeddings(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.94 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_clustered_vectors_need_low_search_depth_and_skewed_cell_spans_pages(
    spark, at_scale
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 9))[np.arange(2000) % 40] + 0.03 * rng.normal(
        size=(2000, 9)
    )
    points[::10] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = create_df(vectors.items(), VECTORS_SCHEMA)
    index = build_index(embeddings, max_training_rows=500, page_entries=50)
    assert (
        max(row["count"] for row in index.entries.groupBy("page").count().collect())
        < 100
    )
    assert index.depth_for(0.95, 5) < 500
    assert_rows(
        index.search(embeddings.filter("vec_id < 12"), 5, 2000),
        brute_force_knn(vectors, range(12), 5),
    )


def test_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300]),
        (3, [3e-300, 0.0]),
        (4, [-3.0, 0.0, 4.0]),
        (4, [5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    embeddings = with_conflicting_columns(
        create_df(
            [*rows, *enumerate(invalid_vectors, 10), (None, [1.0])], VECTORS_SCHEMA
        )
    )
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id not in (2, 3)"), 5
    )
    expected = [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, -0.6),
        (4, 1, 1, -0.6),
        (4, 2, 2, -0.6),
        (4, 3, 3, -0.6),
    ]
    assert_rows(
        neighbours.drop("rank"),
        [(query_id, vec_id, score) for query_id, _, vec_id, score in expected],
    )
    assert_rows(neighbours.filter("query_id = 1"), expected[:3])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert find_nearest_neighbours(
        create_df(rows, VECTORS_SCHEMA), create_df([(0, [1.0, 2.0])], VECTORS_SCHEMA), 5
    ).isEmpty()

"""Test the ordinal regression toxicity model against known parameters and held-out documents."""

import random

import numpy as np
import pytest

from siltworks.llm import queries
from siltworks.llm.toxicity import (
    Examples,
    collect_examples,
    fit_severity,
    grade_toxicity,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import documents, prose, with_conflicting_columns

GRADES_SCHEMA = "doc_id bigint, grade int"


def make_examples(counts: np.ndarray, grades) -> Examples:
    rows, columns = np.nonzero(counts)
    return Examples(
        np.arange(counts.shape[1]),
        rows,
        columns,
        counts[rows, columns],
        np.array(grades),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    counts = rng.integers(2, size=(20_000, 4))
    weights = [2.0, 1.0, 0.0, -1.5]
    thresholds = [-0.5, 1.0, 3.0]
    grades = np.searchsorted(
        thresholds, counts @ weights + rng.logistic(size=len(counts))
    )
    model = fit_severity(make_examples(counts, grades))
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_binary_labels_are_graded_by_marker_words():
    counts = np.array([[0, 9], [0, 9], [2, 9], [3, 0], [6, 0]])
    assert make_examples(
        counts, [0, 1, 1, 1, 1]
    ).graded_by_markers().grades.tolist() == [0, 1, 1, 2, 3]


def test_toxicity_accuracy_on_held_out_documents(spark, corpus_dir):
    docs_df, labels_df = (
        queries.read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    binary_labels_df = labels_df.selectExpr("doc_id", "toxic as grade")
    model = fit_severity(
        collect_examples(
            docs_df, binary_labels_df.filter("doc_id % 4 > 0")
        ).graded_by_markers()
    )
    predictions_df = grade_toxicity(docs_df, model).selectExpr("doc_id", "int(toxic)")
    held_out_df = predictions_df.join(
        binary_labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("grade").avg("toxic").collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8


def test_grade_toxicity_handles_edge_case_documents(spark, at_scale):
    rng = random.Random(1)
    # Synthetic placeholders for insults, in order of increasing severity.
    insults = ["", "meh", "grr meh", "argh grr"]
    training_df = documents(
        (n, f"{prose(n, rng.randint(5, 30))} {insults[n % 4]}") for n in range(600)
    )
    grades = [(doc_id, doc_id % 4) for doc_id in range(600)] + [
        (1, 0),
        (2, None),
        (None, 3),
        (9999, 3),
    ]
    examples = collect_examples(
        with_conflicting_columns(training_df),
        create_df(grades, GRADES_SCHEMA),
        max_examples=400,
    )
    assert len(examples.grades) == 400
    rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (None, "Meh!"),
        (5, "(GRR) meh"),
        (5, "(GRR) meh"),
    ]
    rows += [(6, prose(1, 100_000) + " argh grr")]
    graded = grade_toxicity(
        with_conflicting_columns(documents(rows)), fit_severity(examples)
    ).collect()
    assert [(row.doc_id, row.grade) for row in graded] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (None, 1),
        (5, 2),
        (5, 2),
        (6, 3),
    ]
    assert all(
        abs(row.expected_severity - row.grade) < 0.2 and row.toxic == (row.grade > 0)
        for row in graded
    )


def test_empty_labels_and_empty_corpus(spark, stored):
    labels_df = create_df([], "doc_id bigint, toxic int")
    graded_df = queries.toxicity_grades(
        spark, stored(documents=documents([(1, "a")]), labels=labels_df)
    )
    assert_rows(graded_df, [(1, 0.0, 0, 0.0, False)])
    assert queries.toxicity_grades(spark, stored(documents=documents([]))).isEmpty()

"""End-to-end tests that each corpus pipeline stage's changes propagate to the next stage."""

import random
from collections import Counter

import corpus_pipeline
from siltworks.llm import kneser_ney
from siltworks.llm.passes import passes_for
from siltworks.scratch import pin_as_table
from tests.helpers import create_df
from tests.llm.corpora import documents, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_produces_expected_output(spark, stored, tokenizer_dir):
    rng = random.Random(1)

    def make_sentence(length: int) -> str:
        return " ".join(f"w{int(1000 ** rng.random())}" for _ in range(length))

    texts = {doc_id: make_sentence(120) for doc_id in range(60)}
    footer, words = make_sentence(8), texts[3].split()
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = " ".join(f"{word}###" for word in words)
    texts |= {
        1: f"{texts[1]}\n{footer}",
        2: f"{texts[2]}\n{footer}",
        60: corrupted_text,
        61: None,
        62: texts[4],
    }
    texts[63] = " ".join(words[:60]) + "\n" + " ".join(words[60:])
    rows = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        documents([*rows, rows[5], (None, make_sentence(120), None, "a")])
    )
    data_dir = stored(
        documents=docs,
        labels=create_df([(doc_id, 1, 0) for doc_id in range(50)], LABELS_SCHEMA),
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = pin_as_table(stage(spark, docs, data_dir)).rows
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality_classifier"] == Counter([*range(60), 5, 62, 63, None])
    assert id_counts["line_dedup"] == Counter([*range(60), 5, 63, None])
    assert [row.doc_id for row in results["line_dedup"] if footer in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert id_counts["minhash_near_dedup"] == Counter([*range(60), None])
    source_counts = Counter(row.source for row in results["source_mixing"])
    assert [source_counts[name] for name in ("a", "b", None)] == [38, 15, 8]
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["source_mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, stored, tokenizer_dir):
    assert corpus_pipeline.run(
        spark, stored(documents=documents([]), labels=create_df([], LABELS_SCHEMA))
    ).isEmpty()


def test_scoring_uses_at_most_four_passes_regardless_of_corpus_size(
    spark, stored, monkeypatch
):
    planned_passes = []

    def plan_one_word_per_pass(words, words_per_pass, most=1):
        planned_passes.append(passes_for(words, 1, most))
        return planned_passes[-1]

    monkeypatch.setattr(kneser_ney, "passes_for", plan_one_word_per_pass)
    docs = documents([(1, "a b c"), (2, "")])
    filtered = corpus_pipeline.filter_quality(
        spark,
        docs,
        stored(documents=docs, labels=create_df([(1, 1, 0)], LABELS_SCHEMA)),
    )
    assert [row.doc_id for row in filtered.collect()] == [1] and len(
        planned_passes[-1]
    ) == 4

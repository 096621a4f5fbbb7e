"""Test the sharded Kneser-Ney model against a reference implementation and held-out quality labels."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from siltworks import scratch
from siltworks.llm import kneser_ney, queries
from siltworks.llm.buckets import group_by_bucket, bucket_records
from siltworks.llm.kneser_ney import estimate_discounts, assign_folds, train_model
from siltworks.llm.ngrams import filter_interior_positions, tokenize_texts
from siltworks.llm.passes import Pass
from siltworks.llm.quality import (
    drop_low_quality,
    score_quality,
    compute_language_quantiles,
)
from siltworks.llm.words import hash_words
from siltworks.sources.files import Location
from tests.helpers import assert_rows, create_df
from tests.llm.corpora import documents, prose, with_conflicting_columns, split_words


def make_zipf_text(rng: random.Random, length: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.45))}" for _ in range(length))


def compute_reference_perplexities(training_texts, texts):
    """Compute interpolated modified Kneser-Ney perplexities token by token, using the full training vocabulary."""

    def tokenize(text):
        runs = [list(run) for _, run in groupby(split_words(text))]
        return [(word, len(run)) for run in runs for word in run]

    def extract_trigrams(text):
        padded = [
            "<s>",
            "<s>",
            *(
                token if token in vocabulary else "<unknown>"
                for token in tokenize(text)
            ),
            "</s>",
        ]
        return list(zip(padded, padded[1:], padded[2:]))

    def compute_probability(fold, ngram):
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        next_counts = successors[fold, ngram[:-1]]
        discounts = discounts_by_order[len(ngram)]
        if not next_counts:
            return compute_probability(fold, ngram[1:])
        count, (backoff_mass, total) = next_counts[ngram[-1]], compute_context_totals(
            fold, ngram[:-1]
        )
        return (
            count
            - discounts[min(count, 3)]
            + backoff_mass * compute_probability(fold, ngram[1:])
        ) / total

    @cache
    def compute_context_totals(fold, context):
        next_counts = successors[fold, context]
        discounts = discounts_by_order[len(context) + 1]
        return (
            sum(discounts[min(count, 3)] for count in next_counts.values()),
            next_counts.total(),
        )

    vocabulary = {token for text in training_texts for token in tokenize(text)}
    folds = assign_folds(pa.array(training_texts))
    counts = Counter(
        (fold, ngram)
        for text, fold in zip(training_texts, folds)
        for ngram in extract_trigrams(text)
    )
    successors = defaultdict(Counter)
    discounts_by_order = {}
    for order in (3, 2, 1):
        counts_of_counts = Counter(counts.values())
        discounts_by_order[order] = estimate_discounts(
            np.array([counts_of_counts[freq] for freq in (1, 2, 3, 4)])
        )
        for (fold, ngram), count in counts.items():
            successors[fold, ngram[:-1]][ngram[-1]] = count
        counts = Counter((fold, ngram[1:]) for fold, ngram in counts)
    assert sum(
        compute_probability(0, ("<s>", ("w1", 1), word))
        for word in [*vocabulary, "<unknown>", "</s>"]
    ) == pytest.approx(1)

    def compute_perplexity(text, fold):
        probabilities = [
            compute_probability(fold, ngram) for ngram in extract_trigrams(text)
        ]
        return math.exp(-np.log(probabilities).mean())

    return [
        compute_perplexity(text, 1 - fold)
        for text, fold in zip(texts, assign_folds(pa.array(texts)))
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(np.array([100, 50, 20, 10])).tolist() == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert estimate_discounts(np.array([7, 0, 0, 0])).tolist() == [0, 0.5, 1.0, 1.5]


def test_sharded_perplexities_match_reference(spark, settings):
    rng = random.Random(1)
    texts = [make_zipf_text(rng, rng.randint(0, 80)) for _ in range(300)]
    expected = compute_reference_perplexities(texts[:200], texts)
    df = create_df(enumerate(texts), "key bigint, text string").repartition(3)
    model = train_model(df.filter("key < 200"), words_per_pass=800)
    # With broadcast joins disabled, the frequent n-grams are shuffled too.
    for threshold in ("10m", "-1"):
        settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
        scores = model.perplexities(df).orderBy("key").collect()
        assert [row.perplexity for row in scores] == pytest.approx(expected, rel=1e-4)
        assert [row.tokens for row in scores] == [
            len(split_words(text)) + 1 for text in texts
        ]


def test_large_vocabulary_keeps_separate_counts_per_word(spark):
    texts = [
        f"{prose(seed, 400)} ending{copy}"
        for seed in range(200)
        for copy in range(1 + seed % 3)
    ]
    assert len({word for text in texts for word in split_words(text)}) > 2**16
    df = create_df(enumerate(texts), "key bigint, text string")
    scores = train_model(df).perplexities(df).orderBy("key").collect()
    assert [row.perplexity for row in scores] == pytest.approx(
        compute_reference_perplexities(texts, texts), rel=1e-4
    )


def test_weights_have_flat_schema_and_one_row_per_ngram(spark):
    weights_df = train_model(create_df([("a b",)] * 2, "text string")).weights
    assert weights_df.dtypes == [("gram", "bigint"), ("weight", "int")]
    # Including the start and end tokens, there are four unigrams, four bigrams and three trigrams.
    assert weights_df.count() == weights_df.select("gram").distinct().count() == 11


def test_skewed_ngrams_match_reference_without_materializing_all_weights(
    spark, monkeypatch
):
    rng = random.Random(3)
    vocabulary = [f"w{rank}" for rank in range(1, 80) for _ in range(80 // rank)]
    texts = [
        " ".join(rng.choices(vocabulary, k=50)) + " all rights reserved"
        for _ in range(400)
    ]
    df = create_df(enumerate(texts), "key bigint, text string")
    counts_by_path = {}
    stored_totals = []
    original_write = scratch._written

    def spy_write(df, folder, counting):
        stored = original_write(df, folder, counting)
        counts_by_path[folder] = stored.counted
        stored_totals.append(
            sum(
                count
                for path, count in counts_by_path.items()
                if Location(spark, path).exists()
            )
        )
        return stored

    monkeypatch.setattr(scratch, "_written", spy_write)
    model = train_model(df, words_per_pass=11_000, records_per_bucket=1000)
    scores = model.perplexities(df).orderBy("key").collect()
    assert [row.perplexity for row in scores] == pytest.approx(
        compute_reference_perplexities(texts, texts), rel=1e-4
    )
    assert (
        len(model.smoothing.value.hot_pairs["w"]) > 4
        and max(stored_totals) < 0.7 * model.weights.count()
    )


def test_partition_count_is_sized_per_pass(spark, at_scale, settings, monkeypatch):
    rng = random.Random(6)
    cores = spark.sparkContext.defaultParallelism
    texts = [
        f"{make_zipf_text(rng, 30)} {prose(seed % 40, 5)} {prose(seed % 40, 5)}"
        for seed in range(100)
    ]
    df = scratch.pin(
        create_df(enumerate(texts), "key bigint, text string").repartition(3 * cores)
    )
    settings({"spark.sql.shuffle.partitions": str(3 * cores)})
    conf_before = spark.conf.getAll
    model = train_model(df, words_per_pass=4000)
    partition_counts = []
    original_sums_by_key = kneser_ney._sums_by_key

    def spy_sums_by_key(lookups, weights, buckets):
        sums_df = original_sums_by_key(lookups, weights, buckets)
        partition_counts.append(
            (lookups.rdd.getNumPartitions(), sums_df.rdd.getNumPartitions())
        )
        return sums_df

    monkeypatch.setattr(kneser_ney, "_sums_by_key", spy_sums_by_key)
    scores = model.perplexities(df).orderBy("key").collect()
    assert [row.perplexity for row in scores] == pytest.approx(
        compute_reference_perplexities(texts, texts), rel=1e-4
    )
    assert partition_counts == [(cores, cores)] * 2
    conf_after = spark.conf.getAll
    assert conf_before.items() <= conf_after.items() and not any(
        name.startswith("parquet.") for name in conf_after
    )


def test_group_by_bucket_returns_one_row_per_bucket_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    table = (
        spark.range(0, 500, numPartitions=5)
        .selectExpr("xxhash64(id) as gram", "id")
        .toArrow()
    )
    expected = bucket_records(
        table["gram"].to_numpy(), 7, id=table["id"].to_numpy()
    ).to_pydict()
    actual = group_by_bucket(spark.createDataFrame(table), 7).collect()
    assert sorted((row.bucket, sorted(row.id)) for row in actual) == list(
        zip(expected["bucket"], expected["id"])
    )


def test_pass_hashes_only_words_in_its_ngrams():
    rng = random.Random(5)
    texts = [make_zipf_text(rng, 30) + " " + prose(seed, 300) for seed in range(20)] + [
        "",
        None,
        "a a",
        "a",
        "a b a a a",
    ]
    texts = pa.array(texts)
    all_tokens, counts = tokenize_texts(texts, assign_folds(texts))
    assert counts.tolist() == [len(split_words(text)) for text in texts.to_pylist()]

    def extract_ngrams(token_lists, current_pass):
        tokens = token_lists.flatten().to_numpy()
        positions = current_pass.places(tokens)
        return tokens[positions].tolist(), [
            tokens[pos - 1 : pos + 2].tolist()
            for pos in filter_interior_positions(tokens, positions)
        ]

    for current_pass in (Pass(index, 12) for index in range(12)):
        pass_tokens, pass_counts = tokenize_texts(
            texts, assign_folds(texts), current_pass
        )
        assert (
            extract_ngrams(pass_tokens, current_pass)
            == extract_ngrams(all_tokens, current_pass)
            and pass_counts.tolist() == counts.tolist()
        )
        assert len(pass_tokens.flatten()) < 0.4 * len(all_tokens.flatten())


def test_word_hashes_are_consistent_and_distinct_across_lengths():
    words = [
        stem * size + suffix
        for stem in ("a", "é", "\0")
        for size in range(1, 40)
        for suffix in ("", "b", "\xa0")
    ]
    texts = [
        " ".join(words),
        None,
        "",
        " \t",
        "\r\n\x0b".join(reversed(words)) + "\x0c",
    ]
    hashes, counts = hash_words(pa.array(texts))
    assert counts.tolist() == [len(words), 0, 0, 0, len(words)]
    assert hashes.tolist() == hashes[::-1].tolist() and len(set(hashes)) == len(words)


def test_quality_filter_accuracy_on_held_out_documents(spark, corpus_dir):
    docs_df, labels_df = (
        queries.read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, labels_df.filter("quality = 1 and doc_id % 3 > 0")
    )
    held_out_df = scored_df.join(
        labels_df.filter("quality = 0 or doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_computes_quantiles_per_language(spark):
    rows = [("en", float(value), value <= 4) for value in range(1, 10)]
    rows += [(None, 50.0, None)] * 3 + [("en", None, True)]
    quantiles = compute_language_quantiles(
        create_df(rows, "lang string, perplexity double, trusted boolean"), 0.5
    ).collect()
    assert {row.lang: row[1:] for row in quantiles} == {
        "en": pytest.approx((3, 6, 2), rel=1e-3),
        None: pytest.approx((50, 50, 50), rel=1e-3),
    }


def test_drop_low_quality_handles_edge_case_documents(spark, at_scale):
    rng = random.Random(2)
    rows = [(doc_id, make_zipf_text(rng, 100)) for doc_id in range(60)]
    rows += [
        rows[0],
        (60, None),
        (61, " \n"),
        (62, prose(1)),
        (63, "w1 " * 50),
        (64, make_zipf_text(rng, 100), None),
    ]
    rows += [
        (65, make_zipf_text(rng, 2000) + " " + prose(2, 100_000)),
        (None, prose(3)),
        (None, make_zipf_text(rng, 100)),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    filtered_df = drop_low_quality(
        docs_df,
        create_df(
            [(doc_id,) for doc_id in [*range(50), 0, 60, None, 999]], "doc_id bigint"
        ),
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), zip([*range(60), 0, 64, None]))


def test_empty_trusted_set_and_empty_corpus(spark):
    empty_ids_df = create_df([], "doc_id bigint")
    assert_rows(
        score_quality(documents([(1, "a"), (2, "")]), empty_ids_df).select(
            "doc_id", "kept"
        ),
        [(1, True), (2, False)],
    )
    assert score_quality(documents([]), empty_ids_df).isEmpty()

"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980) on sparse word counts.

A single weight vector maps a text to a score, and ordered thresholds map that score to grades:
P(grade > k) = sigmoid(score - threshold k). The expected severity is the sum of these probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, make_valid_utf8

from siltworks.llm.rows import sample_by_hash, select_as
from siltworks.llm.words import (
    hash_texts,
    lookup_sorted,
    split_words,
    split_text_batches,
)
from siltworks.operators.joins import broadcast_if_small
from siltworks.scratch import workspace

# Chi-squared critical value at p = 0.001.
_MIN_LLR_STATISTIC = 10.83
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.2
_EDGE_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pM\pN]+$"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Examples:
    """Labelled texts as a sparse COO matrix: word `words[columns[i]]` occurs `counts[i]` times in text `rows[i]`."""

    words: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    grades: np.ndarray

    def graded_by_markers(
        self, cutoffs: Sequence[int] = (3, 6), min_precision: float = 0.9
    ) -> "Examples":
        """Convert binary labels to ordinal grades, for corpora without severity labels.

        A word is a marker if at least a `min_precision` fraction of the texts containing it are flagged.
        A flagged text gets grade 1, plus one for each of the `cutoffs` that its marker count reaches.
        """
        is_flagged = self.grades > 0
        doc_counts = np.bincount(self.columns, minlength=len(self.words))
        is_marker = (
            np.bincount(self.columns, is_flagged[self.rows], len(self.words))
            >= min_precision * doc_counts
        )
        marker_counts = np.bincount(
            self.rows, self.counts * is_marker[self.columns], len(is_flagged)
        )
        return replace(
            self,
            grades=is_flagged * (1 + np.searchsorted(cutoffs, marker_counts, "right")),
        )


@dataclass(frozen=True)
class SeverityModel:
    """Weights of sorted word hashes, and the thresholds between the ascending `grades` seen in training."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per entry in `grades`."""
        rows, columns, counts = _build_term_matrix(self.words, texts)
        scores = np.bincount(
            rows, self.weights[columns] * _log_scale(counts), len(texts)
        )
        return np.diff(
            _sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]), axis=1
        )


def collect_examples(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 40_000,
    max_words: int = 1024,
) -> Examples:
    """Sample up to `max_examples` labelled documents by hash, keeping the `max_words` most discriminative words.

    `grades` has `doc_id` and an integer `grade`, where 0 is harmless. Rows with a null are ignored,
    and an id with multiple labels gets its highest grade. Identical texts are deduplicated. Word
    counting and feature selection run in Spark; the two limits bound what is collected into memory.
    """
    labels = grades.select("doc_id", col("grade").cast("bigint")).dropna()
    with workspace(docs.sparkSession) as scratch:
        labelled = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
        labelled = scratch.store(
            labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled = broadcast_if_small(
            sample_by_hash(labelled.rows, "doc_id", labelled.counted, max_examples),
            max_examples,
        )
        texts = (
            _select_texts(docs)
            .join(sampled, "doc_id")
            .groupBy("text")
            .agg(F.max("grade").alias("grade"))
        )
        texts, num_texts = scratch.store(texts)
        words = _select_discriminative_words(texts, num_texts, max_words)
        schema = "hash bigint, grade bigint, columns array<int>, counts array<int>"
        table = (
            texts.mapInArrow(partial(_vectorize_batches, words), schema)
            .orderBy("hash")
            .limit(max_examples)
            .toArrow()
        )
    columns, counts = (table[name].combine_chunks() for name in ("columns", "counts"))
    rows = pc.list_parent_indices(columns).to_numpy()
    return Examples(
        words,
        rows,
        columns.flatten().to_numpy(),
        counts.flatten().to_numpy(),
        table["grade"].to_numpy(),
    )


def fit_severity(examples: Examples, l1_penalty: float = 0.5) -> SeverityModel:
    """Fit the model by maximum likelihood, with L1 regularisation of strength `l1_penalty` on the weights.

    The thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    If all examples share one grade the model always predicts it, and with no examples it predicts 0.
    """
    grades, ranks = np.unique(examples.grades, return_inverse=True)
    num_words = len(examples.words)
    if len(grades) < 2:
        return SeverityModel(
            examples.words,
            np.zeros(num_words),
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
        )
    features = _log_scale(examples.counts)

    def compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:num_words]
        threshold_params = params[num_words:]
        scores = np.bincount(
            examples.rows, weights[examples.columns] * features, len(ranks)
        )
        bounds = _pad_thresholds(compute_thresholds(threshold_params))
        lower_cdf = _sigmoid(bounds[ranks] - scores)
        upper_cdf = _sigmoid(bounds[ranks + 1] - scores)
        probabilities = np.maximum(upper_cdf - lower_cdf, 1e-12)
        grad_weights = np.bincount(
            examples.columns,
            (1 - upper_cdf - lower_cdf)[examples.rows] * features,
            num_words,
        )
        grad_bounds = np.bincount(
            ranks, lower_cdf * (1 - lower_cdf) / probabilities, len(bounds)
        )
        grad_bounds -= np.bincount(
            ranks + 1, upper_cdf * (1 - upper_cdf) / probabilities, len(bounds)
        )
        grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        return np.append(
            grad_weights + l1_penalty * np.sign(weights), grad_threshold_params
        )

    empirical_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    params = np.concatenate(
        [
            np.zeros(num_words),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = params - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return SeverityModel(
        examples.words,
        params[:num_words],
        grades,
        compute_thresholds(params[num_words:]),
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return every row's `doc_id`, `expected_severity`, median `grade`, `toxic_probability` and `toxic`.

    A text is toxic if its median grade is above 0; ties resolve to the lower grade. Each row is
    scored on its full text without a shuffle, so null and duplicate ids pass through. A null or
    empty text is scored like any text with no vocabulary words. Other columns are ignored, and
    empty input returns no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            probabilities = model.chances(batch["text"])
            grade = model.grades[
                np.argmax(np.cumsum(probabilities, axis=1) >= 0.5, axis=1)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_severity": (probabilities * model.grades).sum(axis=1),
                    "grade": grade.astype(np.int32),
                    "toxic_probability": probabilities[:, model.grades > 0].sum(axis=1),
                    "toxic": grade > 0,
                }
            )

    schema = "doc_id bigint, expected_severity double, grade int, toxic_probability double, toxic boolean"
    return _select_texts(docs).mapInArrow(score_batches, schema)


def _select_texts(docs: DataFrame) -> DataFrame:
    return select_as(
        docs, doc_id=col("doc_id").cast("bigint"), text=make_valid_utf8("text")
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _log_scale(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _hash_normalised_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words after lower-casing them and stripping leading and trailing punctuation.

    Return the sorted distinct hashes, and the hash index and text index of each word occurrence.
    """
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), _EDGE_PUNCTUATION, ""
    )
    hashes, hash_indices = np.unique(
        hash_texts(normalised).view(np.int64), return_inverse=True
    )
    return hashes, hash_indices[words.codes], words.owners


def _build_term_matrix(
    words: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, codes, text_indices = _hash_normalised_words(texts)
    columns = lookup_sorted(words, np.arange(len(words)), hashes, -1)[codes]
    cells, counts = np.unique(
        (text_indices << 32 | columns)[columns >= 0], return_counts=True
    )
    return cells >> 32, cells.astype(np.int32), counts.astype(np.int32)


def _vectorize_batches(words: np.ndarray, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        rows, columns, counts = _build_term_matrix(words, batch["text"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "hash": hash_texts(batch["text"].fill_null("")).view(np.int64),
                "grade": batch["grade"],
                "columns": pa.ListArray.from_arrays(offsets, columns),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        hashes, codes, text_indices = _hash_normalised_words(batch["text"])
        cells, _ = np.unique(text_indices << 32 | codes, return_counts=True)
        columns, is_flagged = (
            cells.astype(np.int32),
            (batch["grade"].to_numpy() > 0)[cells >> 32],
        )
        harmful, harmless = (
            np.bincount(columns[mask], minlength=len(hashes))
            for mask in (is_flagged, ~is_flagged)
        )
        yield pa.record_batch(
            {"word": hashes, "harmful": harmful, "harmless": harmless}
        )


def _select_discriminative_words(
    texts: DataFrame, num_texts: int, max_words: int
) -> np.ndarray:
    """Return the sorted hashes of the words most associated with harmful texts, by likelihood-ratio test."""
    base_rate = texts.filter("grade > 0").count() / max(num_texts, 1)
    if base_rate in (0, 1):
        return np.zeros(0, np.int64)
    frequencies = texts.mapInArrow(
        _count_document_frequencies, "word bigint, harmful bigint, harmless bigint"
    )
    words = (
        frequencies.groupBy("word")
        .sum("harmful", "harmless")
        .toDF("word", "harmful", "harmless")
    )
    doc_count = col("harmful") + col("harmless")

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return (
            2 * observed * log(greatest(observed, lit(1)) / (doc_count * expected_rate))
        )

    llr = compute_llr_term(col("harmful"), base_rate) + compute_llr_term(
        col("harmless"), 1 - base_rate
    )
    significant_words = words.filter(
        (col("harmful") > doc_count * base_rate) & (llr >= _MIN_LLR_STATISTIC)
    )
    return np.sort(
        significant_words.orderBy(llr.desc(), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_numpy()
    )

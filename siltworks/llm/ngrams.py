"""Compute 64-bit n-gram hashes for batches of text and detect hot n-grams that would skew a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siltworks.llm.buckets import Batches, numbered, find_first_indices
from siltworks.llm.passes import Pass, tag_hashes
from siltworks.llm.words import (
    GOLDEN_GAMMA,
    find_words,
    mix64,
    find_runs,
    expand_spans,
    split_text_batches,
)

# Boundary markers for a text. They are even because the lowest bit of each token stores its fold.
START, END = 0, 2

# Tokens are stored as little-endian 64-bit integers.
TOKEN_TYPE = np.dtype("<i8")

_TOKENS_PER_BATCH = 500_000

# A unigram or bigram is hot only if its frequency exceeds one in this many tokens, which bounds the hot set.
_MAX_HOT_NGRAMS = 1 << 16

# Text is hashed in chunks small enough to fit in the CPU cache.
_HASHED_BYTES = 512 << 10


def tokenize_texts(
    texts: pa.Array, folds: np.ndarray, current_pass: Pass = Pass(0, 1)
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's word hashes, tagged with its fold and padded with three start markers and one end marker.

    Words outside the current pass's n-grams may be omitted, so each text's full word count is also returned.
    """
    chunks = split_text_batches(
        [pa.record_batch({"text": texts, "fold": folds})], _HASHED_BYTES
    )
    tokens, counts = zip(
        *(
            _tokenize_chunk(chunk["text"], chunk["fold"].to_numpy(), current_pass)
            for chunk in chunks
        )
    )
    return pa.concat_arrays(tokens), np.concatenate(counts)


def _tokenize_chunk(
    texts: pa.Array, folds: np.ndarray, current_pass: Pass
) -> tuple[pa.ListArray, np.ndarray]:
    words, counts = find_words(texts)
    tags, text_ends = words.tags(), np.cumsum(counts)
    is_first_word = np.zeros(len(tags), bool)
    is_first_word[(text_ends - counts)[counts > 0]] = True
    positions = _find_required_positions(tags, is_first_word, current_pass)
    hashes = words.take(positions).hashes()

    repeat_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    repeat_indices = repeat_indices[
        (positions[repeat_indices + 1] == positions[repeat_indices] + 1)
        & ~is_first_word[positions[repeat_indices + 1]]
    ]
    run_starts, repeats = find_runs(repeat_indices - np.arange(len(repeat_indices)))
    run_indices = expand_spans(repeat_indices[run_starts], repeats + 1)
    hashes[run_indices] = mix64(
        hashes[run_indices] + np.repeat(repeats, repeats + 1).astype(np.uint64)
    )

    hash_counts = np.diff(np.searchsorted(positions, text_ends), prepend=0)
    ends = np.cumsum(hash_counts + 4)
    tokens = np.full(ends[-1], START, np.uint64)
    tokens[expand_spans(ends - hash_counts - 1, hash_counts)] = tag_hashes(
        hashes, tags[positions]
    )
    tokens[ends - 1] = END
    tokens = tokens.view(np.int64) & -2 | np.repeat(folds, hash_counts + 4)
    return (
        pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), tokens),
        counts,
    )


def _find_required_positions(
    tags: np.ndarray, is_first_word: np.ndarray, current_pass: Pass
) -> np.ndarray:
    """Return positions of the pass's words, their neighbours, each text's first word and possible consecutive repeats."""
    in_pass = current_pass.owns(tags)
    required = in_pass | is_first_word
    pair_required = in_pass[1:] | in_pass[:-1] | (tags[1:] == tags[:-1])
    required[1:] |= pair_required
    required[:-1] |= pair_required
    return np.flatnonzero(required)


def iter_token_batches(batches: Batches) -> Iterator[np.ndarray]:
    """Decode the binary `tokens` column, yielding the concatenated tokens of a bounded number of whole texts at a time."""
    for batch in batches:
        ends = (
            np.cumsum(pc.binary_length(batch["tokens"]).to_numpy())
            // TOKEN_TYPE.itemsize
        )
        for start, length in zip(*find_runs(ends // _TOKENS_PER_BATCH)):
            buffers = (
                batch["tokens"].slice(start, length).to_numpy(zero_copy_only=False)
            )
            yield np.frombuffer(b"".join(buffers), TOKEN_TYPE)


def is_boundary_marker(tokens: np.ndarray, marker: int) -> np.ndarray:
    """Return a mask of the tokens equal to `marker` (`START` or `END`), ignoring the fold bit."""
    return tokens & -2 == marker


def filter_interior_positions(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the positions whose previous and next tokens belong to the same text."""
    return positions[
        ~is_boundary_marker(tokens[positions], END)
        & ~is_boundary_marker(tokens[positions - 1], END)
    ]


def hash_ngrams(prefix: np.ndarray, *next_words: np.ndarray) -> np.ndarray:
    """Hash the n-grams formed by appending `next_words` to `prefix`, which holds word or shorter n-gram hashes."""
    key = prefix.view(np.uint64)
    for words in next_words:
        key = mix64(~key * GOLDEN_GAMMA + words.view(np.uint64))
    return key.view(np.int64)


def find_hot_ngrams(df: DataFrame, total_tokens: int, threshold: float) -> np.ndarray:
    """Return the unigrams and bigrams that occur well over `threshold` times among the `total_tokens` tokens in `df`.

    Each batch reports only n-grams above half that frequency, so counts are underestimated by at most half the threshold.
    """
    threshold = max(threshold, total_tokens / _MAX_HOT_NGRAMS)

    def count_frequent_ngrams(batches: Batches) -> Batches:
        for tokens in iter_token_batches(batches):
            for keys in (tokens, hash_ngrams(tokens[:-1], tokens[1:])):
                codes, first_indices = numbered(keys)
                counts = np.bincount(codes)
                is_frequent = counts > threshold / 2 * len(tokens) / total_tokens
                yield pa.record_batch(
                    {
                        "gram": keys[first_indices[is_frequent]],
                        "count": counts[is_frequent],
                    }
                )

    totals = (
        df.mapInArrow(count_frequent_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    return totals.filter(col("count") > threshold).toArrow()["gram"].to_numpy()


def skew_aware_key(
    hot_ngrams: np.ndarray, unigram: np.ndarray, bigram: np.ndarray, trigram: np.ndarray
) -> np.ndarray:
    """Return the grouping key: the unigram by default, the bigram if the unigram is hot, or the trigram if both are."""
    keys = unigram.copy()
    positions = np.flatnonzero(find_first_indices(hot_ngrams, unigram) >= 0)
    keys[positions] = bigram = bigram[positions]
    positions = positions[find_first_indices(hot_ngrams, bigram) >= 0]
    keys[positions] = trigram[positions]
    return keys

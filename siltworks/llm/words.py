"""Vectorized word splitting and hashing for text batches within a task, using Arrow and NumPy."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per batch. Intermediate arrays use about fifteen times as much memory.
BATCH_BYTES = 4 << 20

# The odd integer nearest to 2 ** 64 divided by the golden ratio. Multiplying by it disperses nearby values.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SHORT_WORD_BYTES = 32

# Bits to discard from a 64-bit read, indexed by the bytes remaining in the word (0 to 8).
_PADDING_BITS = np.arange(64, -1, -8).astype(np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word `i` is `distinct[codes[i]]` and belongs to the text at index `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word, in order. Each distinct word is hashed once."""
        return hash_texts(self.distinct)[self.codes]


@dataclass(frozen=True)
class WordSpans:
    """Words as `starts` and `lengths` in the `joined` text buffer, which ends with eight padding bytes."""

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "WordSpans":
        """Return the words at the given indices."""
        return WordSpans(self.joined, self.starts[indices], self.lengths[indices])

    def tags(self) -> np.ndarray:
        """Return a weak but cheap 16-bit hash of every word, from its length and its first eight bytes."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=1)
        prefixes = uint64_view[self.starts]
        scratch = _PADDING_BITS.take(self.lengths, mode="clip")
        prefixes <<= scratch
        np.right_shift(prefixes, 32, out=scratch)
        scratch += self.lengths.view(np.uint64)
        prefixes ^= scratch
        prefixes *= GOLDEN_GAMMA
        prefixes >>= 48
        return prefixes.astype(np.uint16)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashing of short words is vectorized over eight-byte blocks."""
        joined = self.joined
        starts = self.starts
        lengths = self.lengths
        uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

        def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return uint64_view[offset:][starts[indices]] << _PADDING_BITS.take(
                lengths[indices] - offset, mode="clip"
            )

        hashes = mix64(read_block(slice(None), 0)) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = mix64(
                mix64(hashes[pending]) ^ read_block(pending, offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        long_words = (
            joined[i : i + size]
            for i, size in zip(starts[pending].tolist(), lengths[pending].tolist())
        )
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts, lengths = find_runs(np.cumsum(sizes, dtype=np.int64) // target_bytes)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without truncation. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        encoded.dictionary,
        codes[is_word],
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of the UTF-8 bytes of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def find_words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return the same words as `split_words`, as spans rather than copies, and the word count per text."""
    encoded = [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    joined = b" ".join([b"", *encoded, b" " * 8])
    content = np.frombuffer(joined, np.uint8)
    is_whitespace = content - 0x09 <= 0x0D - 0x09
    is_whitespace |= content == 0x20
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    words = WordSpans(joined, boundaries[::2] + 1, boundaries[1::2] - boundaries[::2])
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    return words, np.diff(np.searchsorted(words.starts, text_ends), prepend=0)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word that `split_words` finds, in order, and the word count per text."""
    words, counts = find_words(texts)
    return words.hashes(), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or `default` if it is not in the sorted `keys`."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)

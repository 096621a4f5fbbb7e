"""Batch encoding of texts to token ids with a `tokenizers` vocabulary."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from siltworks.llm.words import expand_spans

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A full cache uses about 80 MB per worker.
_CHUNK_CACHE_SIZE = 500_000
_CHUNKS_PER_CALL = 100

# Leading UTF-8 bytes that cannot start whitespace or a special token (which starts with "<").
_IS_WORD_START_BYTE = np.isin(
    np.arange(256),
    [*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
)


@dataclass
class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Byte-level BPE starts a new token at every space that precedes a word, so a text can be split
    into chunks at those positions. Most chunks repeat, so their ids are cached. All other
    tokenizer types encode each text in full.
    """

    tokenizer: Tokenizer
    token_bytes: np.ndarray | None
    remembered: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a tokenizer from its JSON file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _splits_before_words(json.loads(tokenizer.to_str())):
            return cls(tokenizer, None)
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        return cls(tokenizer, token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self.token_bytes is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array(list(map(len, encoded)))
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        chunk_ids = self._chunk_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        sizes = (
            np.fromiter(map(len, chunk_ids), np.int64, len(chunk_ids))
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(b"".join(chunk_ids), ID_TYPE)[
            expand_spans((np.cumsum(sizes) - sizes)[codes], sizes[codes])
        ]
        return ids, np.diff(np.append(0, np.cumsum(sizes[codes]))[text_offsets])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _chunk_ids(self, chunks: Sequence[bytes]) -> list[bytes]:
        cached_ids = list(map(self.remembered.get, chunks))
        new_entries, batchable_chunks = {}, []
        for chunk in (chunk for chunk, ids in zip(chunks, cached_ids) if ids is None):
            if len(chunk) > 1 and chunk[0] == 0x20 and _IS_WORD_START_BYTE[chunk[1]]:
                batchable_chunks.append(chunk)
            else:
                new_entries[chunk] = self._ids(chunk.decode(errors="replace")).tobytes()
        new_entries.update(zip(batchable_chunks, self._joined_ids(batchable_chunks)))
        self.remembered.update(
            islice(new_entries.items(), _CHUNK_CACHE_SIZE - len(self.remembered))
        )
        return [ids or new_entries[chunk] for chunk, ids in zip(chunks, cached_ids)]

    def _joined_ids(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks in concatenated batches, then split the ids per chunk using token byte lengths."""
        if not chunks:
            return []
        batches = (
            b"".join(chunks[i : i + _CHUNKS_PER_CALL])
            for i in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        ids = np.concatenate([self._ids(batch.decode()) for batch in batches])
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), np.cumsum(list(map(len, chunks))), "right"
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:end]
            for start, end in pairwise([0, *(ends * ID_TYPE.itemsize).tolist()])
        ]


def _splits_before_words(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            model[key]
            for key in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and all(map(_is_chunk_safe_token, config["added_tokens"]))
    )


def _is_chunk_safe_token(token: dict) -> bool:
    name = token["content"]
    return (
        name.startswith("<")
        and name.isascii()
        and " " not in name
        and not (token["lstrip"] or token["rstrip"])
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word; also return the index of each text's first chunk."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    text_starts = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
        text_starts
    ] = True
    starts = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(starts, text_starts)

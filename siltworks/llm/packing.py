"""Pack documents into training sequences, grouping similar documents in the same sequence.

Each document's token counts are feature-hashed and randomly projected to a few dimensions. The
projected point's Hilbert curve index is the sort key, so nearby keys indicate nearby points.
Documents are range-sorted by this key, concatenated, and split into fixed-length sequences.
Only keys and lengths are sorted; the token ids are written once and read once.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from siltworks.llm.batches import small_batches
from siltworks.llm.broadcasts import broadcast_by_value
from siltworks.llm.rows import DOCUMENT_KEY, document_key_columns, select_as
from siltworks.llm.tokenizing import ID_TYPE, Encoder
from siltworks.llm.words import mix64, split_text_batches
from siltworks.operators.frames import explode_range
from siltworks.operators.joins import broadcast_if_small
from siltworks.operators.ordered import SUM, aggregate_preceding
from siltworks.scratch import pin_as_table

_HASHED_FEATURES = 1024
_DIMENSIONS = 6
_BITS = 10
_TEXT_BYTES = 2 << 20


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert curve index on a grid with `bits` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_bits = (axes[0] ^ axis) & lower_mask * (1 - is_set)
            axis ^= swap_bits
            axes[0] ^= swap_bits | lower_mask * is_set
    # The interleaved bits are the Gray code of the key, so each bit of the key is the running parity.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def project_to_grid(
    token_ids: np.ndarray, token_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Project each document to a grid point, given the concatenated token ids and per-document token counts."""
    features = (
        mix64(np.arange(int(token_ids.max(initial=0)) + 1, dtype=np.uint64))
        % _HASHED_FEATURES
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(token_counts)) * _HASHED_FEATURES, token_counts)
        + features[token_ids]
    )
    frequencies = np.bincount(
        flat_indices, minlength=len(token_counts) * _HASHED_FEATURES
    ).reshape(len(token_counts), -1)
    # Round to integers so that sums are exact and the result does not depend on how documents are batched.
    vectors = np.rint(4 * np.sqrt(frequencies))
    signs = np.tile([1.0, -1.0], (_DIMENSIONS, _HASHED_FEATURES // 2))
    directions = np.random.default_rng(seed).permuted(signs, axis=1)
    projected = (
        vectors
        @ directions.T
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    # Projections are roughly standard normal; this logistic function makes them roughly uniform.
    return ((2**_BITS - 1) / (1 + np.exp(-1.7 * projected))).astype(np.int64)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, seed: int = 0
) -> DataFrame:
    """Pack documents into sequences of `length` tokens and return the pieces. Only the last sequence can be short.

    Each text is tokenized in full and followed by `end_id`; null or empty text yields only `end_id`.
    Each piece has `doc_id`, `start` (offset in the document), `length`, `ids` (`ID_TYPE` bytes),
    `doc_tokens`, `sequence_id`, `offset` (in the sequence), `curve_key`, and `doc_position` (the
    document's offset in the token stream). Rows with null or duplicate ids are packed too, and are
    distinguished by `doc_position`. Ties on the curve key are broken by id. Invalid UTF-8 bytes are
    replaced with U+FFFD. Other columns are ignored, and empty input produces no pieces.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = broadcast_by_value(docs.sparkSession, Encoder.from_file(tokenizer_file))
    encoded = select_as(
        docs, **document_key_columns(), text=make_valid_utf8("text")
    ).mapInArrow(
        partial(_encode_batches, encoder, end_id, seed),
        "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary",
    )
    with small_batches(docs.sparkSession):
        materialized, row_count = pin_as_table(
            encoded.withColumn("row", monotonically_increasing_id())
        )
    sort_keys = ["curve_key", *DOCUMENT_KEY, "row"]
    with_positions = aggregate_preceding(
        materialized.drop("ids"), [], sort_keys, SUM, col("doc_tokens"), "doc_position"
    )
    positions = pin_as_table(
        with_positions.select("row", "doc_position").fillna(0)
    ).rows
    return _split_into_pieces(
        materialized.join(broadcast_if_small(positions, row_count), "row"), length
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Aggregate pieces into rows of `sequence_id`, `tokens`, `ids`, `doc_ids` and the documents' start `offsets`.

    Short sequences are padded to `length`, unless their token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces.alias("pieces")
    )
    token_count = col("tokens")
    pad_length = (
        when(bit_count(token_count) == 1, 0).otherwise(length - token_count).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return select_as(
        sequences,
        sequence_id=col("sequence_id"),
        tokens=token_count,
        ids=concat(concatenated_ids, padding),
        doc_ids=col("pieces.doc_id"),
        offsets=col("pieces.offset"),
    )


def _encode_batches(
    encoder: Broadcast, end_id: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in split_text_batches(batches, _TEXT_BYTES):
        token_ids, token_counts = encoder.value.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "curve_key": hilbert_keys(
                    project_to_grid(token_ids, token_counts, seed), _BITS
                ),
                "doc_tokens": token_counts + 1,
                "ids": [
                    ids.tobytes() + end_bytes
                    for ids in np.split(token_ids, np.cumsum(token_counts)[:-1])
                ],
            }
        )


def _split_into_pieces(docs: DataFrame, length: int) -> DataFrame:
    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(length))

    doc_start = col("doc_position")
    doc_end = col("doc_position") + col("doc_tokens")
    sequence_start = col("sequence_id") * length
    piece_start = greatest(doc_start, sequence_start)
    piece_length = least(doc_end, sequence_start + length) - piece_start
    id_size = ID_TYPE.itemsize
    return select_as(
        explode_range(
            docs,
            get_sequence_id(doc_start),
            get_sequence_id(doc_end - 1),
            "sequence_id",
        ),
        doc_id=col("doc_id"),
        start=piece_start - doc_start,
        length=piece_length,
        ids=substring(
            "ids",
            ((piece_start - doc_start) * id_size + 1).cast("int"),
            (piece_length * id_size).cast("int"),
        ),
        doc_tokens=col("doc_tokens"),
        sequence_id=col("sequence_id"),
        offset=piece_start - sequence_start,
        curve_key=col("curve_key"),
        doc_position=doc_start,
    )

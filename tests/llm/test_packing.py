"""Tests for tokenization, Hilbert curve ordering and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from siltworks.llm import queries
from siltworks.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from siltworks.llm.tokenizing import ID_TYPE, Encoder
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    parts = [*"   \n\t\r\x00\x1c\x85  　'.<a7é¿—中😀"]
    parts += ["'s", "'ll", " the", "ing", "\n\n", "<|endoftext|>"]
    rng = random.Random(1)
    encoder = Encoder.from_file(f"{tokenizer_dir}/{name}")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    for num_texts in (0, 1500, 1500):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(parts, k=rng.randint(0, 25)))
                for _ in range(num_texts)
            ),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trips_every_row_and_fills_sequences(
    spark, tokenizer_dir, tokenizer_file, at_scale
):
    rows = [(doc_id, prose(doc_id, 7 * doc_id)) for doc_id in range(60)]
    rows += [
        (60, None),
        (61, prose(1, 30_000)),
        (None, "no id"),
        (62, "twice"),
        (62, "twice"),
        (62, "other"),
    ]
    docs = with_conflicting_columns(documents(rows))
    packed = queries.build_packed_pieces(docs, tokenizer_dir)
    pieces = packed.orderBy("sequence_id", "offset").collect()
    position, reconstructed = 0, defaultdict(tuple)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        doc_key = (piece.doc_id, piece.doc_tokens, piece.doc_position)
        assert piece.start == len(
            reconstructed[doc_key]
        ) and piece.ids_crc32 == zlib.crc32(piece.ids)
        reconstructed[doc_key] += tuple(np.frombuffer(piece.ids, ID_TYPE).tolist())
        position += piece.length
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, ids) for (doc_id, *_), ids in reconstructed.items()
    ) == Counter(expected)
    assert all(
        num_tokens == len(ids) for (_, num_tokens, _), ids in reconstructed.items()
    )
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(pieces))
    assert_rows(
        queries.build_packed_pieces(docs.repartition(5), tokenizer_dir),
        collect_rows(packed),
    )


def test_documents_on_same_topic_are_packed_together(spark, tokenizer_file):
    rng = random.Random(2)
    topics = [prose(topic, 40).split() for topic in range(8)]
    docs = documents(
        (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=300)))
        for doc_id in range(240)
    )
    pieces = (
        pack_documents(docs, tokenizer_file, 1)
        .filter("start = 0")
        .orderBy("doc_position")
        .collect()
    )
    assert (
        np.mean([prev.doc_id % 8 == curr.doc_id % 8 for prev, curr in pairwise(pieces)])
        > 0.8
    )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 1, 0, 0, 0, 0, 0]), (11, [257, 257, 257, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, words, last
):
    pieces = pack_documents(
        documents([(7, " a" * words)]), tokenizer_file, end_id=1, length=8
    )
    sequences = (
        assemble_sequences(pieces, pad_id=0, length=8).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [257] * 8,
        last,
    ]


def test_empty_table(spark, stored, tokenizer_dir):
    assert queries.packed_sequences(
        spark, stored(documents=documents([])), tokenizer_dir
    ).isEmpty()

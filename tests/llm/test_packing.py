"""Tests that sequence packing exactly preserves the tokenizer's token ids."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries
from reelwise.llm.batches import iter_text_batches
from reelwise.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from reelwise.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    folder_of,
    generate_text,
    read_fixture_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [*"  \n\n\t.,!'s1é  \x85\x1c\U0001f600", "'ll", "the", "<|endoftext|>"]


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def lasting_encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name))


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder = lasting_encoder(name)
    actual = [
        ids
        for batch in iter_text_batches(pa.array(texts, pa.string()), 30)
        for ids in encoder.encode(*batch)
    ]
    assert [unpack_token_ids(ids.as_py()) for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_packs_each_token_once_and_fills_sequences(spark, tmp_path):
    texts = [
        *read_fixture_texts(),
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 50_000),
    ]
    source = folder_of(tmp_path, documents=make_documents(spark, texts).repartition(5))
    pieces = queries.packed_pieces(spark, source).collect()
    expected_ids = [[*reference_token_ids(text), 0] for text in texts]
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = expected_ids[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.length > 0 and piece.doc_tokens == len(token_ids)
        token_slice = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(token_slice)
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, expected_ids)))
    n_full, remainder = divmod(sum(doc_offsets.values()), 1024)
    assert sequence_lengths == dict(enumerate([1024] * n_full + [remainder]))


@pytest.mark.parametrize("n_words, padded", [(9, 2), (10, 8), (15, 8)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, n_words, padded):
    text = " the" * n_words
    pieces_df = pack_documents(make_documents(spark, [text]), sequence_length=8)
    first, last = sorted(assemble_sequences(pieces_df, 8, pad_id=7).collect())
    assert (
        unpack_token_ids(first.ids + last.ids)
        == [*reference_token_ids(text), 0, *[7] * 8][: 8 + padded]
    )
    expected_boundary = {"offset": 0, "doc_id": 0, "start": 8, "length": last.n_tokens}
    assert [boundary.asDict() for boundary in last.boundaries] == [expected_boundary]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [None, "a"], (1, "a"), (None, "")), "part", "ids", "start"
    )
    pieces_df = pack_documents(docs_df).select("doc_id", "offset", "length")
    assert_same_rows(pieces_df, [(0, 0, 1), (1, 1, 2), (1, 3, 2), (None, 5, 1)])
    assert assemble_sequences(pack_documents(make_documents(spark, []))).isEmpty()

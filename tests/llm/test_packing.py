"""Tests for tokenization, chunking and sequence packing."""

import itertools
import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from riskloom.llm.packing_plan import _SumIndex, plan_patterns
from riskloom.llm.tokenization import FragmentEncoder
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS

FRAGMENTS = [
    *" \n\t\r\x0b\u00a0\u0085\u2003.,'<é×ßя文7",
    "the",
    "s",
    "ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return FragmentEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_idx, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(packed_rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return token_counts


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected_ids = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected_ids, []),
        list(map(len, expected_ids)),
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 4)))
def test_plan_packs_each_piece_exactly_once(length_counts):
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(length_counts, 40):
        assert sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == length_counts


@pytest.mark.parametrize(
    "lengths, n_sequences",
    [
        ([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], 3),
        ([24, 24, 18, 18, 18, 18], 2),
        ([1] * 121, 3),
    ],
)
def test_exact_fit_packing_minimizes_sequence_count(lengths, n_sequences):
    assert (
        sum(repeats for _, repeats in plan_patterns(Counter(lengths), 60))
        == n_sequences
    )


@given(st.sets(st.integers(1, 30), min_size=1))
def test_sum_index_updates_after_consuming_a_length(lengths):
    index = _SumIndex(dict.fromkeys(lengths, 1), 30)
    index.consume((lengths.pop(),))
    for n, table in enumerate([index.singles, index.pairs, index.triples], 1):
        sum_counts = Counter(map(sum, itertools.product(lengths, repeat=n)))
        assert table.tolist() == [sum_counts[total] for total in range(31)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_round_trips_edge_case_documents(
    odd_documents, tokenizer_file, as_if_large, name
):
    path = str(Path(tokenizer_file).with_name(name))
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_documents, path, 2, capacity=500), 500
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert max(sequence_lengths(rows).values()) == 500
    unpacked_pieces = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert_same_rows(unpacked_pieces, expected_pieces(EDGE_CASE_DOCUMENTS, path, 500))


def test_handles_empty_input_and_rejects_invalid_lengths(documents, frame):
    assert queries.packing_manifest(documents([])).collect() == []
    for length in (None, 0, 1025):
        with pytest.raises(ValueError, match="from 1 to 1024"):
            pack_pieces(
                frame("doc_id bigint, piece int, length bigint", [(1, 0, length)])
            )


def test_sample_documents_pack_into_near_minimal_sequence_count(
    spark, small_dir, tokenizer_file
):
    texts = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_documents(spark, small_dir).collect()
    expected = [
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces(texts, tokenizer_file, 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    token_counts = sequence_lengths(rows)
    assert max(token_counts.values()) == 1024
    assert len(token_counts) <= 1.005 * math.ceil(token_counts.total() / 1024)

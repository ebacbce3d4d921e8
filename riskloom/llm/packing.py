"""Split tokenized documents into pieces and pack them into fixed-capacity sequences.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns the n-th
piece of each length to a slot, and Spark ranks the pieces and joins them to the plan. Packing is
therefore global across the corpus, regardless of its size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from riskloom.llm.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    segment_ids,
    ragged_ranges,
    text_slices,
)
from riskloom.llm.corpus import select_id_and_text
from riskloom.llm.packing_plan import PackingPattern, plan_patterns
from riskloom.llm.tokenization import (
    FragmentEncoder,
    TextEncoder,
    supports_fragment_encoding,
)
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_rank
from riskloom.sources.sinks import create_parameter_df
from riskloom.workspace import materialize_as_parquet, get_shuffle_partitions

CAPACITY = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "first_rank bigint, repeats bigint, first_sequence bigint, offset bigint"
_ENCODE_BYTES = 2**21


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    capacity: int = CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per piece: ``doc_id, piece, start, length, ids``.

    ``eos_token_id`` is appended to each document; a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split, and only the first piece may be under capacity.
    ``ids`` holds little-endian uint32 token ids. Duplicate rows and rows with a null id are
    processed normally. ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = (
        FragmentEncoder if supports_fragment_encoding(tokenizer_json) else TextEncoder
    )
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for row_slice in text_slices(batch["text"], _ENCODE_BYTES):
                token_ids, lengths = broadcast_state.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(token_ids, np.cumsum(lengths), eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, lengths + 1, capacity
                )

    return select_id_and_text(documents, id_column, text_column).mapInArrow(
        encode_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and pieces within a sequence are contiguous from offset 0. Pieces of
    equal length are assigned slots in id order, and duplicate rows each get a slot. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Raises
    ValueError if a length is null or outside 1 to ``capacity``. Empty input returns an empty result.
    """
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    length_counts = dict(pieces.groupBy(length_or_zero).count().collect())
    slots = _pattern_slots(plan_patterns(length_counts, capacity))
    slots_by_length = (
        create_parameter_df(
            pieces.sparkSession, slots, f"length bigint, {_SLOT_SCHEMA}"
        )
        .groupBy("length")
        .agg(
            expr(
                "collect_list(struct(first_rank, repeats, first_sequence, offset)) AS slots"
            )
        )
    )
    with_sort_key = pieces.selectExpr(
        "length", "struct(doc_id, piece) AS place", "struct(*) AS row"
    )
    ranked = with_rank(
        with_sort_key,
        ["length"],
        "place",
        "rank",
        get_shuffle_partitions(pieces.sparkSession),
    )
    slot_expr = "filter(slots, slot -> rank - slot.first_rank BETWEEN 0 AND slot.repeats - 1)[0]"
    return (
        join_lookup(ranked, slots_by_length, ["length"])
        .selectExpr("row", "rank", f"{slot_expr} AS slot")
        .selectExpr(
            "row.*",
            "slot.first_sequence + rank - slot.first_rank AS sequence_id",
            "slot.offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one training row per sequence: ``sequence_id, ids, doc_ids, offsets``.

    The per-piece ``doc_ids`` and ``offsets`` can be used to mask cross-document attention.
    """
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_indices = segment_ids(n_pieces)
    piece_indices = ragged_ranges(np.zeros_like(doc_lengths), n_pieces)
    end_offsets = doc_lengths[doc_indices] - capacity * (
        n_pieces[doc_indices] - 1 - piece_indices
    )
    piece_lengths = np.minimum(end_offsets, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": end_offsets - piece_lengths,
            "length": piece_lengths,
            "ids": pack_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(piece_lengths)
            ),
        }
    )


def _pattern_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``(length, first_rank, repeats, first_sequence, offset)`` for each pattern slot."""
    first_sequence, assigned_counts = 0, Counter()
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            yield length, assigned_counts[length], repeats, first_sequence, offset
            assigned_counts[length] += repeats
            offset += length
        first_sequence += repeats

"""An n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. Tasks pre-aggregate counts map-side
and shuffle sorted blocks of hashes by shard, so a frequent n-gram costs one entry per block. Each
shard merges its blocks, stores exact unigram counts, and inserts higher-order n-grams into its
partition of the filter. Words and n-grams are identified by 64-bit hashes.

A model within the broadcast size limit is broadcast, and texts are scored without a shuffle.
A larger model stays sharded and lookup requests are shuffled to the shards, with the same results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from riskloom.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    run_starts,
    string_bytes,
    text_slices,
)
from riskloom.llm.corpus import select_id_and_text, text_or_empty, text_udf
from riskloom.llm.log_frequency_filter import (
    BITS_PER_ENTRY,
    build_shard,
    probe_levels,
    assign_shards,
)
from riskloom.llm.ngrams import SCORES_TYPE, NgramBatch, Smoothing
from riskloom.operators.lookup import SALT, salt_hot_keys
from riskloom.workspace import materialize

ORDER = 2
PRIOR_STRENGTH = 1000.0
MAX_BROADCAST_BYTES = 256 * 2**20
TEXT_BYTES_PER_SHARD = 2**23
MIN_SHARDS = 256

_COUNTING_BYTES = 2**22
_BATCHES_PER_PROBE_GROUP = 8
_BLOCK_SCHEMA = (
    "shard int, words binary, word_counts binary, ngrams binary, ngram_counts binary"
)
_SHARD_SCHEMA = (
    "shard int, words binary, word_counts binary, filter binary, n_tokens bigint"
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: a DataFrame with one row per non-empty shard, plus summary statistics."""

    shards: DataFrame
    order: int
    n_shards: int
    n_documents: int
    n_tokens: int
    n_types: int
    filter_words: int

    @property
    def size_in_bytes(self) -> int:
        """Upper bound on the memory a worker needs to hold the full model."""
        return 8 * (2 * self.n_types + self.filter_words + 2 * self.n_shards)


def fit_ngram_model(
    documents: DataFrame,
    *,
    order: int = ORDER,
    bits_per_entry: int = BITS_PER_ENTRY,
    text_column: str = "text",
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in all documents.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A
    null or empty text yields only that token. Duplicate rows are counted each time they occur.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = documents.select(text_or_empty(text_column).alias("text"))
    n_documents, n_bytes = texts.selectExpr(
        "count(*)", "sum(octet_length(text))"
    ).first()
    n_shards = max(MIN_SHARDS, math.ceil((n_bytes or 0) / TEXT_BYTES_PER_SHARD))

    def merge_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_shard(blocks, bits_per_entry)

    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order, n_shards=n_shards), _BLOCK_SCHEMA
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(merge_blocks, _SHARD_SCHEMA)
    )
    totals = shards.selectExpr(
        "sum(n_tokens)", "sum(length(words) div 8)", "sum(length(filter) div 8)"
    ).first()
    return NgramModel(
        shards, order, n_shards, n_documents, *(total or 0 for total in totals)
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    *,
    prior_strength: float = PRIOR_STRENGTH,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document, returning ``doc_id, n_tokens, n_known, base_score, score``.

    Both scores are log10 probabilities of the whole text. ``base_score`` uses exact unigram counts
    with add-0.5 smoothing over the vocabulary plus one unknown token. ``score`` interpolates each
    higher order in turn, using the lower-order probabilities as a Dirichlet prior with
    ``prior_strength`` pseudo-counts (MacKay and Peto, 1995).

    A null or empty text has one token. Duplicate rows and rows with a null id are scored normally.
    A model fitted on no documents scores every text as 0. Empty input returns an empty result.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    smoothing = Smoothing(
        model.n_documents, model.n_tokens, model.n_types, prior_strength
    )
    score_fn = (
        _score_with_broadcast
        if model.size_in_bytes <= max_broadcast_bytes
        else _score_with_shard_lookups
    )
    return score_fn(texts, model, smoothing).select("doc_id", "scores.*")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNTING_BYTES):
            ngrams = NgramBatch(batch["text"][row_slice], order)
            word_counts = np.bincount(ngrams.word_of, minlength=len(ngrams.word_keys))
            ngram_keys, ngram_counts = np.unique(ngrams.ngram_keys, return_counts=True)
            shard_ids, word_offsets, ngram_offsets = _shard_boundaries(
                ngrams.word_keys, ngram_keys, n_shards
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "words": pack_binary_array(ngrams.word_keys, word_offsets),
                    "word_counts": pack_binary_array(
                        word_counts.astype(np.uint32), word_offsets
                    ),
                    "ngrams": pack_binary_array(ngram_keys, ngram_offsets),
                    "ngram_counts": pack_binary_array(
                        ngram_counts.astype(np.uint32), ngram_offsets
                    ),
                }
            )


def _shard_boundaries(
    word_keys: np.ndarray, ngram_keys: np.ndarray, n_shards: int
) -> list[np.ndarray]:
    """Return the ids of non-empty shards and their offsets into both sorted key arrays."""
    assignments = [assign_shards(keys, n_shards) for keys in (word_keys, ngram_keys)]
    shard_ids = np.union1d(*(ids[run_starts(ids)] for ids in assignments))
    boundaries = np.append(shard_ids, n_shards)
    return [
        shard_ids.astype(np.int32),
        *(np.searchsorted(ids, boundaries) for ids in assignments),
    ]


def _build_shard(
    blocks: Iterator[pa.RecordBatch], bits_per_entry: int
) -> pa.RecordBatch:
    words = ngrams = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for batch in blocks:
        shard_id = batch["shard"][:1]
        words = _merge_counts(*words, batch["words"], batch["word_counts"])
        ngrams = _merge_counts(*ngrams, batch["ngrams"], batch["ngram_counts"])
    return pa.record_batch(
        {
            "shard": shard_id,
            "words": [words[0].tobytes()],
            "word_counts": [words[1].tobytes()],
            "filter": [build_shard(*ngrams, bits_per_entry).tobytes()],
            "n_tokens": [int(words[1].sum())],
        }
    )


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: pa.Array, new_counts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([keys, unpack_binary_array(new_keys, np.uint64)])
    counts = np.concatenate([counts, unpack_binary_array(new_counts, np.uint32)])
    sort_indices = np.argsort(keys)
    group_starts = run_starts(keys := keys[sort_indices])
    return keys[group_starts], np.add.reduceat(counts[sort_indices], group_starts)


def _lookup_counts(
    query_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys), counts.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return counts[indices] * (keys[indices] == query_keys)


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, smoothing: Smoothing
) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(_collect_shards(model))
    order = model.order

    def score_batch(batch: pa.Array) -> pa.Array:
        word_keys, word_counts, filter_words, shard_offsets = broadcast_model.value
        ngrams = NgramBatch(batch, order)
        unique_keys, inverse_indices = np.unique(ngrams.ngram_keys, return_inverse=True)
        levels = probe_levels(unique_keys, filter_words, shard_offsets)[inverse_indices]
        return ngrams.scores(
            _lookup_counts(ngrams.word_keys, word_keys, word_counts), levels, smoothing
        )

    return texts.select(
        "doc_id", text_udf(score_batch, SCORES_TYPE)("text").alias("scores")
    )


def _collect_shards(model: NgramModel) -> tuple[np.ndarray, ...]:
    """Collect all shards into arrays of word keys, word counts, filter words and filter offsets."""
    # An empty shard gets a filter of one zeroed 64-bit word.
    vocab_sizes = np.zeros(model.n_shards, int)
    filter_sizes = np.ones(model.n_shards, int)
    shard_sizes = model.shards.selectExpr(
        "shard", "length(words) div 8", "length(filter) div 8"
    )
    for shard_id, vocab_size, filter_size in shard_sizes.collect():
        vocab_sizes[shard_id], filter_sizes[shard_id] = vocab_size, filter_size
    vocab_offsets = lengths_to_offsets(vocab_sizes)
    filter_offsets = lengths_to_offsets(filter_sizes)

    word_keys = np.zeros(model.n_types, np.uint64)
    word_counts = np.zeros(model.n_types, np.min_scalar_type(model.n_tokens))
    filter_words = np.zeros(filter_offsets[-1], np.uint64)
    n_partitions = math.ceil(model.size_in_bytes / 2**24)
    for row in model.shards.coalesce(n_partitions).toLocalIterator():
        vocab_size = slice(*vocab_offsets[row.shard : row.shard + 2])
        filter_size = slice(*filter_offsets[row.shard : row.shard + 2])
        word_keys[vocab_size] = np.frombuffer(row.words, np.uint64)
        word_counts[vocab_size] = np.frombuffer(row.word_counts, np.int64)
        filter_words[filter_size] = np.frombuffer(row.filter, np.uint64)
    return word_keys, word_counts, filter_words, filter_offsets


def _score_with_shard_lookups(
    texts: DataFrame, model: NgramModel, smoothing: Smoothing
) -> DataFrame:
    """Look up each batch's distinct keys in their shards, then join the results back and score."""
    batches = materialize(
        texts.mapInArrow(
            _pack_text_batches, "doc_ids array<bigint>, texts array<string>"
        ).withColumn("batch", monotonically_increasing_id())
    )
    build_requests = partial(
        _build_lookup_requests, order=model.order, n_shards=model.n_shards
    )
    requests = materialize(
        batches.mapInArrow(
            build_requests, "batch bigint, shard int, words binary, ngrams binary"
        )
    )
    # Hot keys appear in every batch, so salt each shard's requests into groups to limit skew.
    requests, shards = salt_hot_keys(
        requests,
        model.shards,
        ["shard"],
        spread=xxhash64("batch"),
        rows_per_salt=min(_BATCHES_PER_PROBE_GROUP * model.n_shards, 2**20),
    )
    lookup_results = (
        requests.groupBy("shard", SALT)
        .cogroup(shards.groupBy("shard", SALT))
        .applyInArrow(
            _lookup_in_shard,
            "batch bigint, shard int, word_counts binary, levels binary",
        )
        .groupBy("batch")
        .agg(
            expr(
                "sort_array(collect_list(struct(shard, word_counts, levels))) AS answers"
            )
        )
    )
    score_batches = partial(
        _score_lookup_results, order=model.order, smoothing=smoothing
    )
    joined = batches.join(lookup_results.hint("merge"), "batch")
    return joined.mapInArrow(score_batches, f"doc_id bigint, scores {SCORES_TYPE}")


def _pack_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        list_columns = [
            pa.ListArray.from_arrays([0, len(chunk)], column)
            for column in chunk.columns
        ]
        yield pa.record_batch(list_columns, ["doc_ids", "texts"])


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ngrams = NgramBatch(row["texts"].values, order)
        ngram_keys = np.unique(ngrams.ngram_keys)
        shard_ids, word_offsets, ngram_offsets = _shard_boundaries(
            ngrams.word_keys, ngram_keys, n_shards
        )
        yield pa.record_batch(
            {
                "batch": pa.repeat(row["batch"], len(shard_ids)),
                "shard": shard_ids,
                "words": pack_binary_array(ngrams.word_keys, word_offsets),
                "ngrams": pack_binary_array(ngram_keys, ngram_offsets),
            }
        )


def _lookup_in_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    words = questions["words"].combine_chunks()
    ngrams = questions["ngrams"].combine_chunks()
    counts = _lookup_counts(
        unpack_binary_array(words, np.uint64),
        unpack_binary_array(shard["words"], np.uint64),
        unpack_binary_array(shard["word_counts"], np.int64),
    )
    filter_words = (
        unpack_binary_array(shard["filter"], np.uint64)
        if len(shard)
        else np.zeros(1, "u8")
    )
    levels = probe_levels(unpack_binary_array(ngrams, np.uint64), filter_words)
    return pa.table(
        {
            "batch": questions["batch"],
            "shard": questions["shard"],
            "word_counts": pack_binary_array(counts, string_bytes(words)[1] // 8),
            "levels": pack_binary_array(levels, string_bytes(ngrams)[1] // 8),
        }
    )


def _score_lookup_results(
    batches: Iterator[pa.RecordBatch], order: int, smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ngrams = NgramBatch(row["texts"].values, order)
        lookup_results = row["answers"].values
        _, inverse_indices = np.unique(ngrams.ngram_keys, return_inverse=True)
        levels = unpack_binary_array(lookup_results.field("levels"), np.uint8)[
            inverse_indices
        ]
        counts = unpack_binary_array(lookup_results.field("word_counts"), np.int64)
        scores = ngrams.scores(counts, levels, smoothing)
        yield pa.record_batch({"doc_id": row["doc_ids"].values, "scores": scores})

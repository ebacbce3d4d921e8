"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.language_model import fit_ngram_model, score_documents
from riskloom.llm.log_frequency_filter import build_shard, expected_counts, probe_levels
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, tokenize_words

START, END = " start", " end"


def brute_force_scores(train_texts, eval_rows, order, smoothing=1000.0):
    """Yield the expected score rows, assuming the Bloom filter has no false positives."""

    def ngrams(text, n):
        tokens = [START, *tokenize_words(text), END]
        return [(n, *tokens[max(i - n + 1, 0) : i + 1]) for i in range(1, len(tokens))]

    counts = Counter(
        g for text in train_texts for n in range(1, order + 1) for g in ngrams(text, n)
    )
    unigram_counts = [count for gram, count in counts.items() if gram[0] == 1]
    for doc_id, text in eval_rows:
        ngram_counts = np.array([counts[gram] for gram in ngrams(text, 1)], float)
        probs = (ngram_counts + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        row = [
            doc_id,
            len(ngram_counts),
            int((ngram_counts > 0).sum()),
            float(np.log10(probs).sum()),
        ]
        for n in range(2, order + 1):
            levels = np.array([counts[gram].bit_length() for gram in ngrams(text, n)])
            context_counts = np.array([len(train_texts), *ngram_counts[:-1]])
            ngram_counts = np.min(
                [expected_counts(levels), ngram_counts, context_counts], axis=0
            )
            probs = (ngram_counts + smoothing * probs) / (context_counts + smoothing)
        yield *row, float(np.log10(probs).sum())


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**40)
    shard = build_shard(keys, counts, bits_per_entry=10)
    errors = probe_levels(keys, shard) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.02
    assert (probe_levels(absent_keys, shard) > 0).mean() < 0.02


@pytest.mark.parametrize("order, max_broadcast_bytes", [(2, 2**30), (3, 2**30), (3, 0)])
def test_scores_match_brute_force_with_or_without_broadcast(
    odd_documents, order, max_broadcast_bytes
):
    train_df = odd_documents.filter("doc_id > 0")
    model = fit_ngram_model(train_df, order=order, bits_per_entry=4096)
    scores_df = score_documents(
        odd_documents, model, max_broadcast_bytes=max_broadcast_bytes
    )
    train_texts = [row.text for row in train_df.collect()]
    assert_same_rows(
        scores_df, brute_force_scores(train_texts, EDGE_CASE_DOCUMENTS, order)
    )


def test_partitioned_and_broadcast_models_have_same_false_positives(spark, tiny_dir):
    docs_df = read_corpus_table(spark, tiny_dir, "documents")
    model = fit_ngram_model(queries.NGRAM_FOLD.others(docs_df), bits_per_entry=4)
    partitioned_scores_df = score_documents(
        docs_df.repartition(3), model, max_broadcast_bytes=0
    )
    assert_same_rows(partitioned_scores_df, score_documents(docs_df, model).collect())


def test_handles_empty_input(documents):
    model = fit_ngram_model(documents([]))
    assert score_documents(documents([]), model).collect() == []
    assert_same_rows(score_documents(documents(["a b"]), model), [(0, 3, 0, 0.0, 0.0)])


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")["doc_id", "text"].collect()
    )
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(
        w for i in texts.keys() - held_out_ids for w in [*tokenize_words(texts[i]), END]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, small_dir).collect()
    expected = [
        (
            i,
            i in held_out_ids,
            len(tokens),
            sum(w in counts for w in tokens),
            n_train,
            base_score,
        )
        for n_train in [counts.total()]
        for i, text in texts.items()
        for tokens in [[*tokenize_words(text), END]]
        for base_score in [
            sum(math.log10((counts[w] + 0.5) / smoothed_total) for w in tokens)
        ]
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.85
    )

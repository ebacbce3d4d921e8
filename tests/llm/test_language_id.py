"""Tests for the byte-level GRU and language identification, using two synthetic languages."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import byte_gru, queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.language_id import (
    LanguageTrainingSettings,
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS

SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING = LanguageTrainingSettings(max_documents=60, n_steps=60, excerpt_bytes=24)
# Both languages have the same character frequencies, so only character order distinguishes them.
SYLLABLES = {"aa": ["kat", "mil", "sör"], "bb": ["tak", "lim", "rös"]}


def generate_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_words))


@pytest.fixture
def labelled(frame):
    rows = [
        (n, generate_text(lang, 30, n), lang)
        for n, lang in enumerate(["aa", "aa", "bb"] * 40)
    ]
    return frame(
        SCHEMA, [*rows, (200, "kat", None), (201, None, "cc"), (None, "12 3", "cc")]
    )


@pytest.fixture
def network():
    weights = byte_gru.init_network(3, 4, np.random.default_rng(0))
    return byte_gru.Network(*(values.astype(np.float64) for values in weights))


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, 255, 255]], np.uint8).T
    classes = np.array([[2, 2, 2, 1, 1], [0, 0, 0, 0, 0]]).T

    def loss(weights):
        probs = byte_gru.position_probabilities(weights, windows)
        true_class_probs = np.take_along_axis(probs, classes[:, None], axis=1)[:, 0]
        return -np.log(true_class_probs[windows != byte_gru.PADDING]).mean()

    for name, gradient in (
        byte_gru.loss_gradients(network, windows, classes)._asdict().items()
    ):
        values = getattr(network, name)
        step = 1e-6 * np.random.default_rng(1).normal(size=values.shape)
        if name == "inputs":
            step[:, byte_gru.PADDING :: 256] = 0
        loss_plus, loss_minus = (
            loss(network._replace(**{name: values + s})) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict_middle(*window):
        return byte_gru.position_probabilities(network, np.array([window], np.uint8).T)[
            1
        ]

    assert np.array_equal(predict_middle(1, 2, 3), predict_middle(1, 2, 3, 255, 255))
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(9, 2, 3))
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_identifier_uses_full_text_and_is_independent_of_partitioning(labelled):
    identifier = fit_language_identifier(labelled, FAST_TRAINING)
    refit_identifier = fit_language_identifier(labelled.repartition(5), FAST_TRAINING)
    assert identifier.languages == ("aa", "bb")
    assert all(map(np.array_equal, identifier.network, refit_identifier.network))
    texts = [
        generate_text("aa", 5, 999),
        generate_text("bb", 5, 999),
        f"{generate_text('aa', 9000)} {generate_text('bb', 27_000)}",
    ]
    assert identifier.probabilities(pa.array(texts))[:, 1] == pytest.approx(
        [0, 1, 0.75], abs=0.05
    )


def test_handles_edge_case_documents(labelled, odd_documents, documents, frame):
    identifier = fit_language_identifier(labelled, FAST_TRAINING)
    rows = identify_languages(odd_documents, identifier).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        has_letters = row.doc_id not in (1, 2, 3)
        assert (row.lang_pred != "und") == has_letters == (0.5 <= row.score <= 1)
    assert_same_rows(
        drop_unidentified(odd_documents, identifier), odd_documents.collect()[3:]
    )
    mixed_df = documents(
        [
            generate_text("aa", 50),
            f"{generate_text('aa', 50)} {generate_text('bb', 50)}",
            "12 + 3",
        ]
    )
    assert [
        r.doc_id
        for r in drop_unidentified(mixed_df, identifier, min_score=0.8).collect()
    ] == [0]

    untrained_identifier = fit_language_identifier(frame(SCHEMA, []))
    assert_same_rows(
        identify_languages(documents(["kat"]), untrained_identifier), [(0, "und", 0.0)]
    )
    assert identify_languages(documents([]), identifier).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, small_dir):
    labels = dict(
        read_corpus_table(spark, small_dir, "documents")["doc_id", "lang"].collect()
    )
    rows = queries.document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.96
    )

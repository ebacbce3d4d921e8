"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.positive_unlabelled import non_negative_risk
from riskloom.llm.toxicity import (
    ToxicityTrainingSettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "zarfish", "Zarfling!", "жаброс"]


@pytest.fixture(scope="module")
def corpus():
    """Generate 900 texts, with insults in every fifth one."""
    rng = np.random.default_rng(3)
    texts = []
    for n in range(900):
        words = [f"w{k}x" for k in rng.zipf(1.3, rng.integers(10, 200)) % 5000]
        words += list(rng.choice(INSULTS, 3 if n % 5 == 0 else 0))
        texts.append(" ".join(rng.permutation(words)))
    return texts


@pytest.mark.parametrize("shift", [0, 6])
def test_risk_gradient_matches_finite_differences(shift):
    is_positive = np.arange(60) < 15
    margins = np.random.default_rng(2).normal(-1, 2, 60) + shift * is_positive
    risk, gradient = non_negative_risk(margins, is_positive, 0.3)
    perturbed = [
        non_negative_risk(margins + step, is_positive, 0.3)[0]
        for step in 1e-7 * np.eye(60)
    ]
    assert (np.array(perturbed) - risk) / 1e-7 == pytest.approx(gradient, abs=1e-6)


def test_risk_stays_non_negative_when_overfitting_positives():
    is_positive = np.arange(60) < 15
    risk, _ = non_negative_risk(np.where(is_positive, 50.0, -50.0), is_positive, 0.3)
    assert 0 <= risk < 1e-9


def test_learns_from_few_positive_labels_without_negatives(documents, frame, corpus):
    positives_df = frame(LABEL_SCHEMA, [(n, 1) for n in range(0, 600, 10)])
    settings = ToxicityTrainingSettings(prior=0.2, max_positives=50, max_unlabelled=400)
    model = fit_toxicity_model(documents(corpus[:600]), positives_df, settings)
    refit_model = fit_toxicity_model(
        documents(corpus[:600]).repartition(5), positives_df, settings
    )
    assert np.array_equal(model.weights, refit_model.weights)

    trailing_insults_text = " ".join([*corpus[601:605], *INSULTS])
    test_df = documents(
        [
            *enumerate(corpus[600:]),
            (1000, trailing_insults_text),
            (1005, "ZARFEST, zarfed zarfs"),
        ]
    )
    misclassified_ids = [
        r.doc_id
        for r in score_toxicity(test_df, model).collect()
        if r[2] != (r[0] % 5 == 0)
    ]
    assert len(misclassified_ids) <= 3 and max(misclassified_ids, default=0) < 1000


def test_learns_insult_repeated_in_few_documents(documents, frame, corpus):
    # Eight toxic texts repeat a new insult; twelve benign texts mention it only once.
    toxic_texts = [f"{text}{' blorvax' * 9}" for text in corpus[601:640:5]]
    benign_texts = [f"{text} blorvax" for text in corpus[602:660:5]]
    positives_df = frame(
        LABEL_SCHEMA, [(n, 1) for n in [*range(0, 600, 10), 600, 601, 602, 603]]
    )
    train_df = documents([*corpus[:600], *toxic_texts, *benign_texts])
    model = fit_toxicity_model(
        train_df, positives_df, ToxicityTrainingSettings(prior=128 / 620)
    )
    test_df = documents([f"{corpus[701]}{' blorvax' * 9}", corpus[701]])
    assert [
        row.predicted for row in sorted(score_toxicity(test_df, model).collect())
    ] == [1, 0]


@pytest.mark.parametrize(
    "labels, score",
    [([], 0), ([(4, 0), (1, None)], 0), ([(4, 1)], 1), ([(9, 1), (8, 0)], 0.5)],
)
def test_scores_fall_back_to_prior_without_training_signal(
    odd_documents, frame, labels, score
):
    model = fit_toxicity_model(odd_documents, frame(LABEL_SCHEMA, labels))
    scores = [row.score for row in score_toxicity(odd_documents, model).collect()]
    assert scores == pytest.approx([score] * len(EDGE_CASE_DOCUMENTS), abs=1e-5)


def test_trains_on_edge_case_documents(odd_documents, documents, frame):
    labels_df = frame(
        LABEL_SCHEMA, [(1, 1), (4, 1), (4, 1), (2, 0), (3, 0), (None, 0), (5, None)]
    )
    all_terms_settings = ToxicityTrainingSettings(min_term_texts=1, min_evidence=0)
    model = fit_toxicity_model(odd_documents, labels_df, all_terms_settings)
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert (
        score_toxicity(
            documents([]), fit_toxicity_model(documents([]), labels_df)
        ).collect()
        == []
    )


def test_false_positives_and_recall_on_held_out_sample_documents(spark, small_dir):
    labels_df = read_corpus_table(spark, small_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, small_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    outcomes = [(row.toxic, row.predicted) for row in held_out_df.collect()]
    assert outcomes.count((0, 1)) <= 2 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )

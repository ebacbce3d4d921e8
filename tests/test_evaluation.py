"""Tests for exact and approximate classification metrics."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from riskloom.operators import evaluation
from riskloom.operators.approximate_evaluation import (
    approximate_auc,
    approximate_best_threshold,
)
from riskloom.plans import evaluation as jobs
from riskloom.plans import evaluation_sql
from tests.comparison import assert_same_rows, run_sql

SCORE_SCHEMA = "model_name string, p double, target int"
SAMPLE_SCORES = [
    ("m", p, target)
    for p, target in zip(
        [0.05, 0.1, 0.3, 0.3, 0.5, 0.7, 0.7, 0.9], [0, 0, 1, 0, 0, 1, 0, 1]
    )
]


@pytest.fixture(scope="module")
def hard_scores():
    """Return (model, p, target) rows with distributions that fixed-width bins handle poorly."""
    rng = np.random.default_rng(9)
    target = (rng.random(30_000) < 0.1).astype(int)
    p = 1 / (1 + np.exp(-rng.normal(1.5 * target - 2)))
    models = {
        "smooth": (p, target),
        "crowded": (0.4 + p * 1e-9, target),
        "tied": (np.round(p, 1), target),
        "one hot score": (np.where(rng.random(len(p)) < 0.5, 0.2, p), target),
        "constant": (np.full(50, 0.3), target[:50]),
        "no defaults": (p[:50], np.zeros(50, dtype=int)),
        "only defaults": (p[:50], np.ones(50, dtype=int)),
    }
    return [
        (name, float(x), int(y)) for name, pair in models.items() for x, y in zip(*pair)
    ]


def test_smoothing_breaks_f1_ties(frame):
    invalid_rows = [("m", None, 1), ("m", float("nan"), 1), ("m", 0.99, None)]
    counts_df = evaluation.threshold_counts(
        frame(SCORE_SCHEMA, SAMPLE_SCORES + invalid_rows)
    )
    metrics_df = evaluation.best_threshold_metrics(counts_df)
    assert_same_rows(
        metrics_df.select(
            "threshold", "tp", "fp", "fn", "tn", "accuracy", "recall", "f1", "roc_auc"
        ),
        [(0.3, 3, 3, 0, 2, 0.625, 1.0, 2 / 3, 0.8)],
    )


def test_comparison_is_empty_when_final_model_is_missing(frame):
    thresholds_df = frame("model_name string, threshold double", [("m", 0.3)])
    assert evaluation.f1_at_model_threshold(
        frame(SCORE_SCHEMA, SAMPLE_SCORES), thresholds_df, "x"
    ).isEmpty()


def test_auc_matches_spark_ml(frame, hard_scores, as_if_large):
    scores_df = frame(
        SCORE_SCHEMA, [row for row in hard_scores if row[0] == "one hot score"]
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p", labelCol="target", numBins=0
    )
    actual_auc = (
        evaluation.ranking_metrics(evaluation.threshold_counts(scores_df))
        .first()
        .roc_auc
    )
    assert actual_auc == pytest.approx(evaluator.evaluate(scores_df), abs=1e-12)


def test_approximate_metrics_stay_within_error_bounds(frame, hard_scores):
    scores_df = frame(SCORE_SCHEMA, hard_scores)
    metrics_df = evaluation.best_threshold_metrics(
        evaluation.threshold_counts(scores_df)
    )
    exact_metrics = {row.model_name: row for row in metrics_df.collect()}
    aucs = approximate_auc(scores_df).collect()
    thresholds = approximate_best_threshold(scores_df).collect()
    assert len(aucs) == len(thresholds) == len(exact_metrics)
    for row in aucs:
        expected = exact_metrics[row.model_name]
        assert (row.n_defaults, row.n_repaid) == (
            expected.n_defaults,
            expected.n_repaid,
        )
        assert row.approx_auc == pytest.approx(expected.roc_auc, abs=0.0012)
    for row in thresholds:
        flagged = [
            y
            for name, p, y in hard_scores
            if name == row.model_name and p >= row.threshold
        ]
        assert (row.tp, row.fp) == (flagged.count(1), flagged.count(0))
        assert row.f1 == pytest.approx(exact_metrics[row.model_name].f1, abs=0.0024)


def test_approximate_jobs_match_reference_sql_on_holdout(spark, awkward_dir):
    exact_aucs = {
        row[0]: row[-1] for row in run_sql(awkward_dir, evaluation_sql.ROC_AUC)[1]
    }
    exact_f1s = {
        row[0]: row[-1]
        for row in run_sql(awkward_dir, evaluation_sql.BEST_F1_THRESHOLD)[1]
    }
    approx_auc_df = jobs.approx_roc_auc(spark, awkward_dir).select(
        "model_name", "approx_auc"
    )
    approx_f1_df = jobs.approx_best_threshold(spark, awkward_dir).select(
        "model_name", "f1"
    )
    assert dict(approx_auc_df.collect()) == pytest.approx(exact_aucs, abs=0.002)
    assert dict(approx_f1_df.collect()) == pytest.approx(exact_f1s, abs=0.005)


def test_export_writes_header_and_overwrites_previous_output(
    spark, small_dir, tiny_dir, tmp_path
):
    jobs.predictions_export(spark, small_dir, tmp_path)
    jobs.predictions_export(spark, tiny_dir, tmp_path)
    parts = [
        part.read_text().splitlines()
        for part in (tmp_path / "predictions").glob("*.csv")
    ]
    assert {lines[0] for lines in parts} == {
        "applicant_id,p_alpha,p_beta,p_gamma,p_champion"
    }
    _, expected = run_sql(tiny_dir, evaluation_sql.PREDICTIONS_EXPORT)
    assert sum(len(lines) - 1 for lines in parts) == len(expected)

"""Tests for boosted model training, staged predictions and feature importance."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from riskloom.models.boosting import BASE_MODELS, BoostedTrees, fit_boosted_models
from riskloom.sources.sinks import create_parameter_df
from tests.comparison import assert_same_rows
from tests.quick_models import QUICK_MODELS

FEATURE_NAMES = ["signal", "weak_signal", "noise", "constant"]


def make_training_frame(spark, features, target):
    rows = zip(range(len(features)), target.tolist(), features.tolist())
    return create_parameter_df(
        spark, rows, "sk_id_curr long, target int, features array<double>"
    )


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(11)
    features = rng.normal(size=(900, 4)) * [1, 1, 1, 0]
    return features, (rng.logistic(2 * features[:, 0] + features[:, 1]) > 2).astype(int)


@pytest.fixture(scope="module")
def booster(spark, planted):
    return fit_boosted_models(make_training_frame(spark, *planted), QUICK_MODELS[:1])[
        "subsampled"
    ]


def test_base_models_share_training_schedule():
    assert {(m.rounds, m.learning_rate, m.patience) for m in BASE_MODELS} == {
        (200, 0.05, 50)
    }


def test_fit_is_independent_of_input_partitioning(spark, planted, booster):
    train_df = make_training_frame(spark, *planted)
    refitted_model = fit_boosted_models(train_df.repartition(5), QUICK_MODELS[:1])[
        "subsampled"
    ]
    assert_same_rows(
        refitted_model.score(train_df, "p"), booster.score(train_df, "p").collect()
    )


def test_fit_is_independent_of_cluster_size(spark, monkeypatch):
    rng = np.random.default_rng(14)
    features = rng.normal(size=(60_000, 3))
    train_df = make_training_frame(
        spark, features, (rng.logistic(features[:, 0]) > 2).astype(int)
    )
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        [model] = fit_boosted_models(
            train_df.repartition(cores), QUICK_MODELS[:1]
        ).values()
        scores.append(model.score(train_df, "p").toPandas().sort_values("sk_id_curr").p)
    np.testing.assert_allclose(*scores, rtol=1e-9)


def read_saved_nodes(model, model_dir):
    """Save the model and return its nodes with their training row counts and total weights."""
    model.save(str(model_dir))
    nodes = pd.json_normalize(pd.read_parquet(model_dir / "data").nodeData)
    return nodes.assign(weight=nodes.impurityStats.str[0], is_leaf=nodes.leftChild < 0)


def test_each_model_uses_its_own_hyperparameters(spark, planted, tmp_path):
    features, target = planted
    settings = [replace(model, rounds=8) for model in BASE_MODELS]
    models = fit_boosted_models(
        make_training_frame(spark, np.pad(features, [(0, 0), (0, 1)]), target), settings
    )
    assert [
        max(tree.depth for tree in fitted.model.trees) for fitted in models.values()
    ] == [8, 6, 8]
    assert [fitted.model.getFeatureSubsetStrategy() for fitted in models.values()] == [
        "0.8",
        "0.8",
        "1.0",
    ]
    subsampled, balanced, full = (
        read_saved_nodes(fitted, tmp_path / name) for name, fitted in models.items()
    )

    leaves = subsampled[subsampled.is_leaf]
    assert (leaves.weight.min(), leaves.rawCount.min()) == (pytest.approx(2), 1)
    assert balanced.rawCount.min() == 15 and full.weight.min() == pytest.approx(1)
    assert subsampled.query("id == 0").rawCount.mean() == pytest.approx(
        0.8 * 900, rel=0.03
    )
    assert (
        set(balanced.query("id == 0").rawCount)
        == set(full.query("id == 0").rawCount)
        == {900}
    )
    assert balanced.weight.max() == pytest.approx(900)
    assert full.weight.max() == pytest.approx(2 * sum(target == 0))


def test_rejects_unknown_tree_debug_string_format(booster, monkeypatch):
    debug_string = booster.model.toDebugString.replace("If (", "When (")
    monkeypatch.setattr(type(booster.model), "toDebugString", debug_string)
    with pytest.raises(RuntimeError, match="unknown form"):
        BoostedTrees(booster.model).importances("splits")


def test_final_staged_prediction_matches_model_score(spark, planted, booster):
    scored_df = booster.score(make_training_frame(spark, *planted), "p")
    predictions = booster.with_staged_log_odds(scored_df, "odds").toPandas()
    staged_log_odds = np.stack(predictions.odds)
    assert staged_log_odds.shape == (900, 6)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-staged_log_odds[:, -1])), predictions.p, atol=1e-12
    )


def test_importance_ranks_features_by_signal_strength(booster):
    signal, weak_signal, noise, constant = booster.importances()
    assert signal > weak_signal > noise >= constant == 0
    assert signal + weak_signal + noise == pytest.approx(1)


def test_split_importance_matches_normalized_split_counts(booster):
    n_splits = (booster.model.totalNumNodes - booster.model.getNumTrees) / 2
    n_signal_splits = booster.model.toDebugString.count("If (feature 0 ")
    assert booster.importances("splits")[0] == n_signal_splits / n_splits
    assert booster.importances("splits")[3] == 0

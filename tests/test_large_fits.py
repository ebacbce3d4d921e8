"""Tests for training boosted models across multiple Spark tasks. All data is synthetic."""

from dataclasses import replace
from unittest.mock import Mock
from uuid import uuid4

import numpy as np
import pytest

from riskloom.models import boosting
from riskloom.models.binning import fit_edges
from riskloom.models.boosting import fit_boosted_models
from riskloom.models.vectors import FitLimits
from tests.quick_models import QUICK_MODELS
from tests.test_models import make_training_frame, read_saved_nodes

SUBSAMPLED, BALANCED, FULL = QUICK_MODELS
MULTI_TASK_LIMITS = FitLimits(rows_per_task=500)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data with low-cardinality features, so each value gets its own bin."""
    rng = np.random.default_rng(21)
    features = rng.integers(0, [30, 12, 2, 2, 5, 1], size=(2000, 6)).astype(float)
    risk = features[:, 0] / 8 + features[:, 1] / 6 + features[:, 2] - features[:, 4] / 3
    return make_training_frame(spark, features, (rng.logistic(risk) > 4).astype(int))


def scores(model, rows):
    return model.score(rows, "p").toPandas().sort_values("sk_id_curr").p.to_numpy()


def count_stages_per_job(spark, action):
    """Run ``action`` and return its result and the number of executed stages per Spark job."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages_by_job = [
        filter(None, map(tracker.getStageInfo, job.stageIds)) for job in jobs
    ]
    return result, [
        sum(stage.numCompletedTasks > 0 for stage in stages) for stages in stages_by_job
    ]


def test_multi_task_fit_matches_single_task_without_per_level_shuffle(spark, rows):
    [expected] = fit_boosted_models(rows, [FULL]).values()
    actual, stage_counts = count_stages_per_job(
        spark,
        lambda: fit_boosted_models(rows, [FULL], limits=MULTI_TASK_LIMITS)["full"],
    )
    np.testing.assert_allclose(scores(actual, rows), scores(expected, rows), atol=1e-7)
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-7)
    assert actual.importances("splits") == expected.importances("splits")
    assert sum(n > 1 for n in stage_counts) < FULL.rounds


def test_high_frequency_value_uses_single_bin(spark):
    values = np.concatenate([np.full(3000, -1.0), np.arange(700)])
    train_df = make_training_frame(spark, values[:, None], np.zeros(len(values), int))
    [edges] = fit_edges(train_df, len(values), ["sk_id_curr"], 8, seed=1)
    assert np.bincount(np.searchsorted(edges, values)).tolist() == [3000] + [100] * 7


def test_large_training_set_is_not_downsampled(rows, monkeypatch):
    monkeypatch.setattr(
        boosting, "class_counts", lambda _: {0: 8_000_000, 1: 1_000_000}
    )
    monkeypatch.setattr(boosting, "fit_edges", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        fit_boosted_models(rows, [FULL])
    assert boosting.fit_edges.call_args.args[:2] == (rows, 9_000_000)


def fit_nodes_without_shuffles(spark, rows, settings, model_dir):
    models, stage_counts = count_stages_per_job(
        spark, lambda: fit_boosted_models(rows, [settings], limits=MULTI_TASK_LIMITS)
    )
    assert sum(n > 1 for n in stage_counts) < settings.max_depth
    return read_saved_nodes(models[settings.name], model_dir)


def test_deep_trees_count_every_row_once(spark, rows, tmp_path):
    settings = replace(boosting.FULL, rounds=3)
    nodes = fit_nodes_without_shuffles(spark, rows, settings, tmp_path)
    leaves = nodes[nodes.is_leaf]
    assert (leaves.rawCount.sum(), leaves.rawCount.min()) == (3 * 2000, 1)
    assert leaves.weight.sum() == pytest.approx(
        3 * 2 * rows.where("target = 0").count()
    )


def test_subsampled_model_respects_min_leaf_weight(spark, rows, tmp_path):
    settings = replace(boosting.SUBSAMPLED, rounds=3)
    nodes = fit_nodes_without_shuffles(spark, rows, settings, tmp_path)
    assert (nodes.weight.min(), nodes.rawCount.min()) == (pytest.approx(2), 1)


def test_balanced_model_respects_min_rows_per_leaf(spark, rows, tmp_path):
    settings = replace(boosting.BALANCED, rounds=3)
    nodes = fit_nodes_without_shuffles(spark, rows, settings, tmp_path)
    assert (nodes.rawCount.min(), nodes.weight.max()) == (15, pytest.approx(2000))


@pytest.fixture(scope="module")
def scores_of_one_task(rows):
    return scores(fit_boosted_models(rows, [FULL])["full"], rows)


def test_folds_are_split_across_task_groups_for_small_partitions(rows, monkeypatch):
    monkeypatch.setattr(boosting, "grow_ensembles", Mock(wraps=boosting.grow_ensembles))
    monkeypatch.setattr(
        boosting, "as_spark_model", lambda _, __, fit, trees, *rest: trees
    )
    folds_df = rows.selectExpr("*", "sk_id_curr % 3 AS fold_no")
    settings = replace(FULL, rounds=2)
    fit_args = (
        folds_df,
        [settings],
        [None, 0, 1, 2],
        1,
        ["sk_id_curr"],
        MULTI_TASK_LIMITS,
    )
    fold_models = boosting.fit_fold_models(*fit_args).values()
    blocks, *other_args, n_task_groups = boosting.grow_ensembles.call_args.args
    assert (blocks.getNumPartitions(), n_task_groups) == (2, 2)
    for fold_model, trees in zip(
        fold_models, boosting.grow_ensembles(blocks, *other_args), strict=True
    ):
        assert np.array_equal(np.concatenate(fold_model.model), np.concatenate(trees))


def test_fold_validation_skips_spark_ml_conversion(rows, monkeypatch):
    monkeypatch.setattr(boosting, "as_spark_model", Mock(wraps=boosting.as_spark_model))
    folds_df = rows.selectExpr("*", "sk_id_curr % 3 AS fold_no")
    settings = replace(FULL, rounds=2)
    fit_args = folds_df, [settings], [0], 1, ["sk_id_curr"], MULTI_TASK_LIMITS
    [fold_model] = boosting.fit_fold_models(*fit_args).values()
    staged_rows = fold_model.with_staged_log_odds(rows, "odds").collect()
    assert boosting.as_spark_model.call_count == 0
    converted_model = boosting.BoostedTrees(fold_model.model)
    assert converted_model.with_staged_log_odds(rows, "odds").collect() == staged_rows

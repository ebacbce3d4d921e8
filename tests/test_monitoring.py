"""Tests for calibration and feature drift against reference implementations."""

import numpy as np
import pandas as pd

from riskloom.operators import calibration
from riskloom.operators.calibration import Calibration
from riskloom.operators.drift import feature_drift
from riskloom.plans import features, monitoring
from tests.comparison import assert_same_rows

SCORE_SCHEMA = "model_name string, p double, target int"


def reference_isotonic_regression(train):
    """Return the distinct scores and their isotonic fitted values, using the max-min formula."""
    totals = train.groupby("p").target.agg(["sum", "size"])
    cum_defaults, cum_counts = (
        np.append(0, totals[stat].cumsum()) for stat in ("sum", "size")
    )
    # means[i, j] is the default rate of the scores from i to j.
    means = (cum_defaults[1:] - cum_defaults[:-1, None]) / np.maximum(
        cum_counts[1:] - cum_counts[:-1, None], 1
    )
    return totals.index, [
        means[: k + 1, k:].min(axis=1).max() for k in range(len(totals))
    ]


def reference_drift_metrics(train, test):
    non_null = train.dropna()
    if train.dtype == object:
        frequent_categories = (
            non_null.value_counts().loc[lambda n: 100 * n >= len(train)].index
        )
        bins = [
            values.where(values.isin(frequent_categories), "(rare)")
            for values in (train, test)
        ]
    else:
        ranks = [-(-k * len(non_null) // 10) - 1 for k in range(1, 10) if len(non_null)]
        edges = np.sort(non_null)[ranks]
        tolerances = 1e-9 * np.maximum(1, abs(edges))
        bins = [
            pd.Series((x.to_numpy()[:, None] - edges > tolerances).sum(1))
            for x in (train, test)
        ]
    bins = [
        bin_ids.where(values.notna()) for bin_ids, values in zip(bins, (train, test))
    ]
    proportions = [
        bin_ids.value_counts(normalize=True, dropna=False) for bin_ids in bins
    ]
    p_train, p_test = (
        pd.concat(proportions, axis=1).fillna(0).clip(lower=1e-4).to_numpy().T
    )
    n_unseen = (~test.dropna().isin(non_null)).sum() if train.dtype == object else 0
    return (
        ((p_test - p_train) * np.log(p_test / p_train)).sum(),
        train.isna().mean(),
        test.isna().mean(),
        n_unseen,
    )


def test_calibration_pools_interpolates_and_clips_scores(frame):
    train_rows = [
        ("m", p, target) for p, target in zip([0.2, 0.4, 0.6, 0.8], [0, 1, 0, 1])
    ]
    train_rows += [("tenth", 0.5, int(n == 0)) for n in range(10)] + [
        ("unlabelled", 0.5, None)
    ]
    expected_by_score = {
        0.0: 0,
        0.2: 0,
        0.3: 0.25,
        0.4: 0.5,
        0.5: 0.5,
        0.6: 0.5,
        0.8: 1,
        1.0: 1,
        None: None,
    }
    expected = [("m", p, value) for p, value in expected_by_score.items()]
    expected += [("tenth", 0.9, 0.1), ("unlabelled", 0.5, None)]
    scores_df = frame("model_name string, p double", [row[:2] for row in expected])
    assert_same_rows(
        Calibration.fit(frame(SCORE_SCHEMA, train_rows)).apply(scores_df), expected
    )
    assert (
        Calibration.fit(frame(SCORE_SCHEMA, []))
        .apply(scores_df)
        .where("p_calibrated >= 0")
        .isEmpty()
    )


def test_distributed_calibration_matches_reference_and_can_be_reloaded(
    spark, awkward_dir, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(calibration, "SLICES_PER_MERGE", 8)
    result_df = monitoring.calibrated_scores(spark, awkward_dir, tmp_path)
    score_log = pd.read_parquet(f"{awkward_dir}/score_log.parquet")
    scores = result_df.toPandas().merge(score_log.drop(columns="p"))
    assert len(scores) == len(score_log)
    for _, group in scores.groupby("model_name"):
        train = group[group.set_name == "train"].dropna(subset=["p", "target"])
        expected = pd.Series(
            np.interp(group.p, *reference_isotonic_regression(train)), group.index
        ).where(group.p.notna())
        np.testing.assert_allclose(group.p_calibrated, expected, atol=1e-12)
        by_rating = train.groupby("rating")
        np.testing.assert_allclose(
            by_rating.expected_loss.mean(), 500 * by_rating.target.mean()
        )
    assert set(scores.rating[scores.p.isna()]) == {"E"}
    rescored_df = monitoring.calibrated_scores(
        spark, awkward_dir, None, f"{tmp_path}/calibration"
    )
    assert_same_rows(rescored_df, result_df.collect())


def test_drift_report_matches_reference_metrics(spark, awkward_dir, tmp_path):
    features.applicant_feature_table(spark, awkward_dir, tmp_path)
    train, test = (pd.read_parquet(tmp_path / source) for source in ("train", "test"))
    expected = [
        (name, *reference_drift_metrics(train[name], test[name]))
        for name in test.columns[1:]
    ]
    assert len(expected) == 120
    assert_same_rows(
        monitoring.feature_drift_report(spark, awkward_dir, tmp_path), expected
    )


def test_drift_is_zero_for_identical_inputs_and_empty_for_empty_input(frame):
    df = frame("sk_id_curr long, x double, s string", [(1, 1.0, "a"), (2, None, "b")])
    assert_same_rows(feature_drift(df, df), [("x", 0, 0.5, 0.5, 0), ("s", 0, 0, 0, 0)])
    assert feature_drift(df, df.limit(0)).isEmpty()
    assert feature_drift(df.limit(0), df).isEmpty()

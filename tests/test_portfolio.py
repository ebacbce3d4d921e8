"""Tests for ratings, profit and loss metrics, and score distributions on synthetic data."""

import numpy as np
import pytest

from riskloom.functions.pricing import LoanTerms, RatingScale
from riskloom.operators import portfolio
from riskloom.plans import portfolio as jobs
from tests.comparison import assert_same_rows

SCORE_SCHEMA = "model_name string, p double"
PROBABILITIES = [0.05, 0.1, 0.3, 0.3, 0.5, 0.7, 0.7, 0.9]


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(10)
    return {
        "skewed": rng.beta(1, 9, 3000),
        "on the edges": np.tile(np.linspace(0, 1, 11), 40),
        "no spread inside": np.append(np.full(254, 0.5), [0.0, 1.0]),
        "spike and outliers": np.append(rng.normal(0.5012, 1e-5, 5000), [0.0, 1.0]),
        "two values": np.array([0.2, 0.9]),
    }


def make_values_frame(frame, samples):
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    return frame("g string, value double", rows)


def test_boundary_and_missing_scores_get_worse_rating(frame):
    scores_df = frame(
        SCORE_SCHEMA, [("m", p) for p in [*PROBABILITIES, None, float("nan")]]
    )
    assert (
        "".join(row.rating for row in portfolio.with_rating(scores_df).collect())
        == "ABCCDEEEEE"
    )


def test_profit_and_loss_with_standard_loan_terms(frame):
    scores_df = frame(SCORE_SCHEMA, [("m", p) for p in [*PROBABILITIES, None]])
    losses_df = portfolio.loss_by_rating(portfolio.with_rating(scores_df), [])
    assert_same_rows(portfolio.average_profit(scores_df, []), [(8, -166.25)])
    assert_same_rows(
        losses_df.drop("n", "avg_pd"), zip("ABCDE", [25, 50, 300, 250, 1150])
    )


def test_custom_rating_scale_and_loan_terms(frame):
    scores_df = frame("p double, lent double", [(0.25, 200.0), (0.5, 0.0)])
    rated_df = portfolio.with_rating(scores_df, RatingScale(("pass", "fail"), (0.5,)))
    report_df = portfolio.exposure_by_rating(rated_df, [], LoanTerms("lent", 0.2, 1.0))
    assert_same_rows(
        report_df, [("pass", 1, 200, 0.25, 50, -20), ("fail", 1, 0, None, 0, 0)]
    )


@pytest.mark.parametrize("cuts", [(0.5,), (0.5, 0.2), (0.5, 0.5)])
def test_rejects_invalid_rating_scale(cuts):
    with pytest.raises(ValueError):
        RatingScale(("A", "B", "C"), cuts)


def test_approximate_density_matches_exact_within_tolerance(spark, awkward_dir):
    key_cols = ["model_name", "set_name", "point_no"]
    exact = jobs.score_densities(spark, awkward_dir).where("measure = 'probability'")
    exact = exact.orderBy(key_cols).toPandas()
    approx = jobs.approx_score_density(spark, awkward_dir).orderBy(key_cols).toPandas()
    peak_densities = exact.groupby(key_cols[:2]).density.transform("max")
    assert approx[[*key_cols, "x"]].equals(exact[[*key_cols, "x"]])
    assert ((approx.density - exact.density).abs() <= 0.01 * peak_densities).all()

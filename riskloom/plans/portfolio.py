"""Jobs that compute ratings, profit, loss and their distributions from logged scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import HOLDOUT, MODEL, RATING, SCORE, SET
from riskloom.functions.pricing import (
    CURRENT_POLICY,
    LendingPolicy,
    LoanTerms,
    RatingScale,
)
from riskloom.jobs import job
from riskloom.operators import distributions, portfolio
from riskloom.sources.score_log import SCORE_LOG_APPLICANT, load_scores
from riskloom.sources.sinks import write_table
from riskloom.workspace import resolve_output_folder

# Stricter rating thresholds, larger loans, a higher interest rate and a lower loss given default.
PROPOSED_POLICY = LendingPolicy(
    RatingScale(cuts=(0.05, 0.2, 0.4, 0.6)),
    LoanTerms(amount=2500.0, interest_rate=0.14, loss_given_default=0.45),
)

_PORTFOLIO_KEYS = (MODEL, SET)
_MEASURE_KEYS = (*_PORTFOLIO_KEYS, distributions.MEASURE)


@job
def credit_ratings(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Assign each scored applicant a rating from A to E per model."""
    return _load_rated_scores(spark, input_dir, policy).select(
        SCORE_LOG_APPLICANT, *_PORTFOLIO_KEYS, SCORE, RATING
    )


@job
def rating_distribution(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count applicants per rating for each model and set, and rank the ratings by count."""
    return portfolio.rating_counts(
        _load_rated_scores(spark, input_dir, policy), _PORTFOLIO_KEYS
    )


@job
def rating_backtest(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compare predicted and realized default rates and losses per rating on the holdout set."""
    return portfolio.backtest_ratings(
        _load_rated_scores(spark, input_dir, policy, HOLDOUT), policy.terms
    )


@job
def rating_agreement(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute rating migrations between each pair of models."""
    return portfolio.rating_migrations(
        _load_rated_scores(spark, input_dir, policy), SCORE_LOG_APPLICANT
    )


@job
def expected_profit(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the expected profit per scored applicant under the policy's loan terms."""
    profits_df = portfolio.with_expected_profit(
        load_scores(spark, input_dir), policy.terms
    )
    return profits_df.select(SCORE_LOG_APPLICANT, *_PORTFOLIO_KEYS, "expected_profit")


@job
def average_expected_profit(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute mean expected profit per loan by model and set, assuming all loans are approved."""
    return portfolio.average_profit(
        load_scores(spark, input_dir), _PORTFOLIO_KEYS, policy.terms
    )


@job
def portfolio_expected_loss(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the applicant count, mean default probability and expected loss per rating."""
    return portfolio.loss_by_rating(
        _load_rated_scores(spark, input_dir, policy), _PORTFOLIO_KEYS, policy.terms
    )


@job
def exposure_weighted_portfolio(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute expected loss and profit per rating using each applicant's actual loan amount."""
    terms = replace(policy.terms, amount="amt_credit")
    return portfolio.exposure_by_rating(
        _load_rated_scores(spark, input_dir, policy), _PORTFOLIO_KEYS, terms
    )


@job
def approval_cutoff_profit(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute expected and realized holdout profit per approval cutoff and flag the best cutoff."""
    return portfolio.profit_by_cutoff(
        load_scores(spark, input_dir, HOLDOUT), policy.terms
    )


@job
def lending_policy_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    current: LendingPolicy = CURRENT_POLICY,
    proposed: LendingPolicy = PROPOSED_POLICY,
) -> DataFrame:
    """Compare both policies' ratings, expected loss and profit, and write to ``policy_impact``."""
    policies = {"current": current, "proposed": proposed}
    impact_df = portfolio.compare_policies(
        load_scores(spark, input_dir), _PORTFOLIO_KEYS, policies
    )
    return write_table(
        impact_df, f"{resolve_output_folder(spark, output_dir, 'policy')}/policy_impact"
    )


@job
def score_histograms(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute histograms of default probability and expected profit per model and set."""
    measures_df = distributions.score_measures(
        load_scores(spark, input_dir), _PORTFOLIO_KEYS, policy.terms
    )
    return distributions.histogram(measures_df, _MEASURE_KEYS)


@job
def score_densities(
    spark: SparkSession, input_dir: str, policy: LendingPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute exact kernel densities of default probability and expected profit per model and set."""
    measures_df = distributions.score_measures(
        load_scores(spark, input_dir), _PORTFOLIO_KEYS, policy.terms
    )
    return distributions.kernel_density(measures_df, _MEASURE_KEYS)


@job
def approx_score_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate the kernel density of default probability per model and set.

    The approximation error is within 1% of the peak density.
    """
    scores_df = load_scores(spark, input_dir).withColumnRenamed(SCORE, "value")
    coarse_expansion = distributions.DRAWING_PRECISION
    return distributions.kernel_density(
        scores_df, _PORTFOLIO_KEYS, expansion=coarse_expansion
    ).drop("bandwidth")


def _load_rated_scores(
    spark: SparkSession, input_dir: str, policy: LendingPolicy, *set_names: str
) -> DataFrame:
    return portfolio.with_rating(
        load_scores(spark, input_dir, *set_names), policy.scale
    )

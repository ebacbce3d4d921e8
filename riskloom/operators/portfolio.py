"""Portfolio ratings, profit and loss, computed from a table of default probabilities ``p``.

The probabilities are not calibrated here. Models trained on reweighted or oversampled classes
overestimate them, and that bias carries over to the profit and loss figures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from riskloom.columns import MODEL, RATING, SCORE, TARGET
from riskloom.functions.missing import nan_to_null, drop_missing
from riskloom.functions.pricing import (
    STANDARD_LOAN,
    STANDARD_SCALE,
    LendingPolicy,
    LoanTerms,
    RatingScale,
)
from riskloom.operators.evaluation import filter_labelled_scores, score_counts
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_running_totals
from riskloom.workspace import materialize


def with_rating(scores: DataFrame, scale: RatingScale = STANDARD_SCALE) -> DataFrame:
    """Add a ``rating`` column and replace NaN with null."""
    return nan_to_null(scores).withColumn(RATING, scale.rating(col(SCORE)))


def with_expected_profit(
    scores: DataFrame, terms: LoanTerms = STANDARD_LOAN
) -> DataFrame:
    """Add ``expected_profit``, which is null where the score is missing."""
    return nan_to_null(scores).withColumn(
        "expected_profit", terms.expected_profit(col(SCORE))
    )


def with_rating_and_profit(
    scores: DataFrame, policy: LendingPolicy, score_col: str = SCORE
) -> DataFrame:
    """Add ``rating`` and ``expected_profit``, computed from ``score_col`` under ``policy``."""
    rating = policy.scale.rating(col(score_col))
    profit = policy.terms.expected_profit(col(score_col))
    return nan_to_null(scores).withColumns({RATING: rating, "expected_profit": profit})


def compare_policies(
    scores: DataFrame, group_cols: Sequence[str], policies: Mapping[str, LendingPolicy]
) -> DataFrame:
    """Compute ``n``, ``avg_pd`` and each policy's loss and profit by group and rating combination."""
    score, (row_count, avg_pd, _) = col(SCORE), _loss_aggregates(STANDARD_LOAN)
    policy_terms = [(name, policy.terms) for name, policy in policies.items()]
    return (
        drop_missing(scores, SCORE)
        .groupBy(
            *group_cols,
            *(
                policy.scale.rating(score).alias(f"{name}_rating")
                for name, policy in policies.items()
            ),
        )
        .agg(
            row_count,
            avg_pd,
            *(
                F.sum(terms.loss(score)).alias(f"{name}_loss")
                for name, terms in policy_terms
            ),
            *(
                F.sum(terms.expected_profit(score)).alias(f"{name}_profit")
                for name, terms in policy_terms
            ),
        )
    )


def rating_counts(rated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per group and rating as ``n``; ``size_rank`` is 1 for the most common rating."""
    counts = rated_df.groupBy(*group_cols, RATING).agg(expr("count(*) AS n"))
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("n"), RATING)
    return counts.withColumn("size_rank", row_number().over(rank_window))


def average_profit(
    scores: DataFrame, group_cols: Sequence[str], terms: LoanTerms = STANDARD_LOAN
) -> DataFrame:
    """Return each group's scored row count ``n`` and mean expected profit if all were approved."""
    profits = with_expected_profit(drop_missing(scores, SCORE), terms)
    return profits.groupBy(*group_cols).agg(
        expr("count(*) AS n"), expr("avg(expected_profit) AS avg_expected_profit")
    )


def loss_by_rating(
    rated_df: DataFrame, group_cols: Sequence[str], terms: LoanTerms = STANDARD_LOAN
) -> DataFrame:
    """Aggregate scored rows into ``n``, ``avg_pd`` and ``expected_loss`` per group and rating.

    ``rated_df`` may be a streaming DataFrame.
    """
    return (
        drop_missing(rated_df, SCORE)
        .groupBy(*group_cols, RATING)
        .agg(*_loss_aggregates(terms))
    )


def exposure_by_rating(
    rated_df: DataFrame, group_cols: Sequence[str], terms: LoanTerms
) -> DataFrame:
    """Sum exposure, loss and profit per group and rating, using per-row amounts from ``terms``."""
    score = col(SCORE)
    loans = drop_missing(
        rated_df.withColumn("_amount", terms.principal()), SCORE, "_amount"
    )
    return loans.groupBy(*group_cols, RATING).agg(
        expr("count(*) AS n"),
        expr("sum(_amount) AS exposure"),
        expr(f"try_divide(sum({SCORE} * _amount), sum(_amount)) AS weighted_pd"),
        F.sum(terms.loss(score)).alias("expected_loss"),
        F.sum(terms.expected_profit(score)).alias("expected_profit"),
    )


def backtest_ratings(
    rated_df: DataFrame, terms: LoanTerms = STANDARD_LOAN
) -> DataFrame:
    """Compare the predicted and realized default rate and loss per model and rating."""
    row_count, avg_pd, expected_loss = _loss_aggregates(terms)
    return (
        filter_labelled_scores(rated_df)
        .groupBy(MODEL, RATING)
        .agg(
            row_count,
            expr(f"sum({TARGET}) AS n_defaults"),
            avg_pd,
            expr(f"avg({TARGET}) AS default_rate"),
            expected_loss,
            F.sum(terms.loss(col(TARGET))).alias("realized_loss"),
        )
    )


def rating_migrations(rated_df: DataFrame, applicant_col: str) -> DataFrame:
    """Return the count and share of applicants with each pair of ratings, per pair of models.

    Applicants are pre-aggregated by rating profile (the list of their ratings across all models),
    so model pairs are generated once per distinct profile rather than once per applicant.
    """
    profiles = (
        drop_missing(rated_df, SCORE)
        .groupBy(applicant_col)
        .agg(expr(f"sort_array(collect_list(struct({MODEL}, {RATING}))) AS profile"))
        .groupBy("profile")
        .agg(expr("count(*) AS n"))
    )
    counts = (
        profiles.selectExpr("*", "posexplode(profile) AS (place, a)")
        .selectExpr(
            "n", "a", "explode(slice(profile, place + 2, array_size(profile))) AS b"
        )
        .selectExpr(
            f"a.{MODEL} AS model_a",
            f"b.{MODEL} AS model_b",
            f"a.{RATING} AS rating_a",
            f"b.{RATING} AS rating_b",
            "n",
        )
        .groupBy("model_a", "model_b", "rating_a", "rating_b")
        .agg(expr("sum(n) AS n"))
    )
    return counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY model_a, model_b) AS share"
    )


def profit_by_cutoff(scores: DataFrame, terms: LoanTerms = STANDARD_LOAN) -> DataFrame:
    """Compute each model's profit curve, using each distinct score as an approval ``cutoff``.

    Scores at or below the cutoff are approved. ``is_best`` flags each model's highest realized
    profit, with ties broken by the lowest cutoff. All loans must have the same amount.
    """
    if isinstance(terms.amount, str):
        raise ValueError("Profit by cut-off needs a fixed loan amount, not a column")
    expected_profit = terms.expected_profit(col(SCORE)) * expr("defaults + repaid")
    counts = score_counts(scores).withColumn("expected", expected_profit)
    running_totals = with_running_totals(
        counts, [MODEL], SCORE, ["defaults", "repaid", "expected"]
    )
    realized_profit = terms.interest(col("running_repaid")) - terms.loss(
        col("running_defaults")
    )
    curve = materialize(
        running_totals.withColumn("realized_profit", realized_profit).selectExpr(
            MODEL,
            f"{SCORE} AS cutoff",
            "running_defaults + running_repaid AS n_approved",
            "running_defaults AS n_defaults",
            "running_expected AS expected_profit",
            "realized_profit",
        )
    )
    best_cutoffs = curve.groupBy(MODEL).agg(
        expr("max_by(cutoff, struct(realized_profit, -cutoff)) AS best_cutoff")
    )
    joined_df = join_lookup(curve, best_cutoffs, [MODEL])
    return joined_df.selectExpr(*curve.columns, "cutoff = best_cutoff AS is_best")


def _loss_aggregates(terms: LoanTerms) -> list[Column]:
    # Clamp the mean so rounding error cannot push it out of the rating's band when all scores
    # lie on a band boundary.
    mean_score = f"least(greatest(avg({SCORE}), min({SCORE})), max({SCORE}))"
    return [
        expr("count(*) AS n"),
        expr(f"{mean_score} AS avg_pd"),
        F.sum(terms.loss(col(SCORE))).alias("expected_loss"),
    ]

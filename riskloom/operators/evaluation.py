"""Exact classification metrics over score tables.

A score table has one row per applicant and ``model_name``, with the default probability ``p`` and
the label ``target``. All ranking metrics derive from :func:`threshold_counts`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.columns import MODEL, SCORE, TARGET
from riskloom.functions.missing import nan_to_null, drop_missing
from riskloom.functions.sql_text import double_literal
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_running_totals

# Keeps F1 defined when precision and recall are both 0. As a side effect, it breaks near-ties.
F1_SMOOTHING = 1e-10
# Log loss clips probabilities to this minimum, so that it stays finite for scores of exactly 0 or 1.
MIN_PROBABILITY = 1e-15


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a label and a score."""
    return drop_missing(scores, SCORE).filter(f"{TARGET} IS NOT NULL")


def score_counts(scores: DataFrame, group_cols: Sequence[str] = (MODEL,)) -> DataFrame:
    """Count ``defaults`` and ``repaid`` loans per group and distinct score."""
    return (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, SCORE)
        .agg(
            expr(f"count_if({TARGET} = 1) AS defaults"),
            expr(f"count_if({TARGET} = 0) AS repaid"),
        )
    )


def threshold_counts(
    scores: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Return class counts per group, using each distinct score as the decision ``threshold``.

    ``defaults`` and ``repaid`` count the rows at the threshold, ``tp`` and ``fp`` those at or above
    it, and ``n_defaults`` and ``n_repaid`` those of the whole group.
    """
    cumulative_df = with_running_totals(
        score_counts(scores, group_cols),
        group_cols,
        -col(SCORE),
        ["defaults", "repaid"],
    )
    return cumulative_df.selectExpr(
        *group_cols,
        f"{SCORE} AS threshold",
        "defaults",
        "repaid",
        "running_defaults AS tp",
        "running_repaid AS fp",
        "total_defaults AS n_defaults",
        "total_repaid AS n_repaid",
    )


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that falls back to 0 where it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


F1 = safe_divide_sql("2 * tp", "tp + fp + n_defaults")
# For each repaid loan, count the defaults with a higher score; ties count as one half.
ROC_AUC = (
    "try_divide(sum(repaid * (tp - defaults / 2)), double(sum(defaults)) * sum(repaid))"
)


def log_loss_sql(probability: str) -> str:
    """Build SQL for the log loss, given the predicted ``probability`` of the true class."""
    return f"-ln(greatest({probability}, {double_literal(MIN_PROBABILITY)}))"


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to :func:`threshold_counts`."""
    return counts.selectExpr(
        "*",
        "tp / (tp + fp) AS precision",
        f"{safe_divide_sql('tp', 'n_defaults')} AS recall",
    )


def best_threshold_metrics(
    counts: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute each group's AUC and best-threshold metrics from :func:`threshold_counts`.

    The best threshold has the highest ``smoothed_f1``; exact ties take the lowest threshold.
    """
    f1_sql = f"2 * (precision * recall) / (precision + recall + {double_literal(F1_SMOOTHING)})"
    metrics_sql = "struct(threshold, tp, fp, n_defaults, n_repaid, precision, recall, smoothed_f1)"
    best_df = (
        with_precision_recall(counts)
        .selectExpr("*", f"{f1_sql} AS smoothed_f1")
        .groupBy(*group_cols)
        .agg(
            expr(f"max_by({metrics_sql}, struct(smoothed_f1, -threshold)) AS best"),
            expr(f"{ROC_AUC} AS roc_auc"),
        )
    )
    return best_df.select(*group_cols, "best.*", "roc_auc").selectExpr(
        "*",
        "n_defaults - tp AS fn",
        "n_repaid - fp AS tn",
        "(tp + n_repaid - fp) / (n_defaults + n_repaid) AS accuracy",
        f"{F1} AS f1",
    )


def ranking_metrics(
    counts: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Compute each group's class sizes, ``roc_auc`` and ``log_loss`` from :func:`threshold_counts`.

    The AUC counts tied scores as one half, and is null if a class is absent.
    """
    loss_sql = f"defaults * {log_loss_sql('threshold')} + repaid * {log_loss_sql('1 - threshold')}"
    return counts.groupBy(*group_cols).agg(
        expr("sum(defaults + repaid) AS n"),
        expr("sum(defaults) AS n_defaults"),
        expr("sum(repaid) AS n_repaid"),
        expr(f"{ROC_AUC} AS roc_auc"),
        expr(f"sum({loss_sql}) / sum(defaults + repaid) AS log_loss"),
    )


def with_predictions(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each model's ``threshold`` and the 0/1 ``prediction``; a missing score predicts 0."""
    joined_df = join_lookup(
        nan_to_null(scores), thresholds.select(MODEL, "threshold"), [MODEL]
    )
    return joined_df.selectExpr("*", f"IF({SCORE} >= threshold, 1, 0) AS prediction")


def f1_at_model_threshold(
    scores: DataFrame, thresholds: DataFrame, model: str
) -> DataFrame:
    """Return every model's ``f1`` at the ``threshold`` of ``model``, or no rows if it has none."""
    threshold_df = thresholds.filter(col(MODEL) == model).agg(F.max("threshold"))
    threshold = double_literal(threshold_df.first()[0])
    confusion_counts = (
        filter_labelled_scores(scores)
        .filter(f"{threshold} IS NOT NULL")
        .groupBy(MODEL)
        .agg(
            expr(f"count_if({SCORE} >= {threshold} AND {TARGET} = 1) AS tp"),
            expr(f"count_if({SCORE} >= {threshold} AND {TARGET} = 0) AS fp"),
            expr(f"count_if({TARGET} = 1) AS n_defaults"),
        )
    )
    return confusion_counts.selectExpr(
        MODEL, f"{threshold} AS threshold", f"{F1} AS f1"
    )

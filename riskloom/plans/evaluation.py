"""Jobs that evaluate, combine and export the logged scores of deployed models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import FOLD, HOLDOUT, MODEL, SCORE, SET, TARGET, TRAIN, UNLABELLED
from riskloom.jobs import job
from riskloom.models.stacking import FOREST_BINS, STACK, StackedForest
from riskloom.models.vectors import DEFAULT_FIT_LIMITS, FitLimits
from riskloom.operators import evaluation
from riskloom.operators.approximate_evaluation import (
    approximate_auc,
    approximate_best_threshold,
)
from riskloom.operators.score_tables import has_all_scores, score_column, widen_scores
from riskloom.sources.csv_files import write_predictions
from riskloom.sources.score_log import SCORE_LOG_APPLICANT, filter_by_sets, load_scores
from riskloom.workspace import materialize, resolve_output_folder

# Names of the base models and the production model in the score log.
LOGGED_BASE_MODELS = ("alpha", "beta", "gamma")
LOGGED_FINAL_MODEL = "champion"


@job
def precision_recall_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's holdout precision and recall at every distinct score."""
    counts = evaluation.threshold_counts(load_scores(spark, input_dir, HOLDOUT))
    curve = evaluation.with_precision_recall(counts)
    return curve.select(MODEL, "threshold", "tp", "fp", "precision", "recall")


@job
def best_f1_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's holdout F1."""
    metrics = _tune_thresholds_on_holdout(load_scores(spark, input_dir))
    return metrics.selectExpr(
        MODEL, "threshold", "precision", "recall", "smoothed_f1 AS f1"
    )


@job
def classification_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute holdout confusion counts, accuracy, recall and F1 at each model's tuned threshold."""
    metrics = _tune_thresholds_on_holdout(load_scores(spark, input_dir))
    return metrics.select(
        MODEL, "threshold", "tp", "fp", "fn", "tn", "accuracy", "recall", "f1"
    )


@job
def threshold_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict defaults for holdout and unlabelled applicants at each model's tuned threshold."""
    scores = load_scores(spark, input_dir, HOLDOUT, UNLABELLED)
    predictions = evaluation.with_predictions(
        scores, _tune_thresholds_on_holdout(scores)
    )
    return predictions.select(
        SCORE_LOG_APPLICANT, MODEL, SET, SCORE, "threshold", "prediction"
    )


@job
def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve on the holdout set."""
    counts = evaluation.threshold_counts(load_scores(spark, input_dir, HOLDOUT))
    return evaluation.ranking_metrics(counts).select(
        MODEL, "n_defaults", "n_repaid", "roc_auc"
    )


@job
def model_comparison(
    spark: SparkSession, input_dir: str, final_model: str = LOGGED_FINAL_MODEL
) -> DataFrame:
    """Compute each model's holdout F1 at the threshold tuned for the final model."""
    holdout_df = load_scores(spark, input_dir, HOLDOUT)
    thresholds = _tune_thresholds_on_holdout(
        holdout_df.filter(holdout_df[MODEL] == final_model)
    )
    return evaluation.f1_at_model_threshold(holdout_df, thresholds, final_model)


@job
def fold_validation_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the AUC and log loss of the out-of-fold scores per model and fold."""
    group_cols = [MODEL, FOLD]
    scores = load_scores(spark, input_dir, TRAIN).filter(f"{FOLD} IS NOT NULL")
    return evaluation.ranking_metrics(
        evaluation.threshold_counts(scores, group_cols), group_cols
    ).drop("n_repaid")


@job
def approx_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each model's holdout AUC to within 0.002, without sorting the scores."""
    return approximate_auc(load_scores(spark, input_dir, HOLDOUT))


@job
def approx_best_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each model, find a threshold whose holdout F1 is within 0.005 of the maximum."""
    return approximate_best_threshold(load_scores(spark, input_dir, HOLDOUT))


@job
def align_base_scores(
    spark: SparkSession, input_dir: str, models: Sequence[str] = LOGGED_BASE_MODELS
) -> DataFrame:
    """Pivot each applicant's scores into one column per base model, as input for stacking."""
    wide_df = widen_scores(
        load_scores(spark, input_dir), [SCORE_LOG_APPLICANT, SET], models
    )
    return wide_df.selectExpr("*", f"{has_all_scores(models)} AS is_complete")


@job
def stacked_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = LOGGED_BASE_MODELS,
    bins: int = FOREST_BINS,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
) -> DataFrame:
    """Train a forest on out-of-fold base model scores, then score the holdout and unlabelled sets.

    The forest is saved to ``forest``.
    """
    scores = materialize(
        align_base_scores(spark, input_dir, models).filter("is_complete")
    )
    out_of_fold_df = filter_by_sets(scores, TRAIN).filter(f"{TARGET} IS NOT NULL")
    forest = StackedForest.fit(
        out_of_fold_df, models, [SCORE_LOG_APPLICANT], bins=bins, limits=limits
    )
    forest.save(f"{resolve_output_folder(spark, output_dir, 'stacked-forest')}/forest")
    stacked_scores = forest.score(filter_by_sets(scores, HOLDOUT, UNLABELLED))
    return stacked_scores.select(SCORE_LOG_APPLICANT, SET, TARGET, score_column(STACK))


@job
def predictions_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = (*LOGGED_BASE_MODELS, LOGGED_FINAL_MODEL),
) -> DataFrame:
    """Write ``predictions`` as CSV, one row per unlabelled applicant, and read it back."""
    scores = load_scores(spark, input_dir, UNLABELLED)
    predictions = widen_scores(scores, [SCORE_LOG_APPLICANT], models).drop(TARGET)
    return write_predictions(
        predictions, resolve_output_folder(spark, output_dir, "predictions")
    )


def _tune_thresholds_on_holdout(scores: DataFrame) -> DataFrame:
    return evaluation.best_threshold_metrics(
        evaluation.threshold_counts(filter_by_sets(scores, HOLDOUT))
    )

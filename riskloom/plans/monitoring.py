"""Jobs for feature drift monitoring and score calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.columns import (
    LABELLED_SOURCE,
    MODEL,
    RATING,
    SCORE,
    SET,
    TRAIN,
    UNLABELLED_SOURCE,
)
from riskloom.functions.pricing import CURRENT_POLICY, LendingPolicy
from riskloom.jobs import job
from riskloom.operators.calibration import CALIBRATED, Calibration
from riskloom.operators.drift import feature_drift
from riskloom.plans.features import build_feature_tables
from riskloom.sources.dataset import load_tables
from riskloom.sources.score_log import SCORE_LOG_APPLICANT, filter_by_sets, load_scores
from riskloom.sources.sinks import write_table
from riskloom.workspace import resolve_output_folder


@job
def feature_drift_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-feature drift between labelled and new applicants and write it to ``drift``.

    By common practice, a population stability index above 0.25 calls for retraining.
    """
    feature_tables = build_feature_tables(load_tables(spark, input_dir))
    drift_df = feature_drift(
        feature_tables[LABELLED_SOURCE], feature_tables[UNLABELLED_SOURCE]
    )
    return write_table(
        drift_df, f"{resolve_output_folder(spark, output_dir, 'feature-drift')}/drift"
    )


@job
def calibrated_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    calibration_dir: str | None = None,
    policy: LendingPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Calibrate logged scores to observed default rates and recompute ratings and expected loss.

    Models trained on oversampled defaults overestimate default probability. Each model's calibration
    is fitted on its out-of-fold scores and saved to ``calibration``. Pass that folder as
    ``calibration_dir`` to calibrate later scores without labels or refitting.
    """
    scores_df = load_scores(spark, input_dir)
    if calibration_dir:
        calibration = Calibration.load(spark, calibration_dir)
    else:
        calibration = Calibration.fit(filter_by_sets(scores_df, TRAIN))
        calibration.save(
            f"{resolve_output_folder(spark, output_dir, 'calibration')}/calibration"
        )
    calibrated_score = col(CALIBRATED)
    return calibration.apply(scores_df).select(
        SCORE_LOG_APPLICANT,
        MODEL,
        SET,
        SCORE,
        calibrated_score,
        policy.scale.rating(calibrated_score).alias(RATING),
        policy.terms.loss(calibrated_score).alias("expected_loss"),
    )

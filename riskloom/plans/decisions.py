"""Inference and explanation jobs for a saved model. They do no training.

``model_dir`` is the ``model`` directory of a training run, or a directory containing the four
``saved_*`` tables; it defaults to the input directory. ``model_id`` selects a model from those
tables and defaults to the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.columns import APPLICANT_ID, MODEL
from riskloom.functions.pricing import CURRENT_POLICY, LendingPolicy
from riskloom.jobs import job
from riskloom.models.explanation import top_features
from riskloom.models.reasons import MAX_REASONS, prediction_changes, top_reasons
from riskloom.models.saved_model import SavedModel
from riskloom.models.stacking import STACK
from riskloom.operators.applicants import applicant_features, feature_table_columns
from riskloom.operators.history import build_history_features
from riskloom.operators.portfolio import with_rating_and_profit
from riskloom.operators.score_tables import score_column
from riskloom.sources import schemas
from riskloom.sources.dataset import load_tables, require_tables
from riskloom.sources.sinks import write_table
from riskloom.workspace import (
    materialize,
    resolve_output_folder,
    get_shuffle_partitions,
)


@job
def score_applications(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    model_id: int | None = None,
    policy: LendingPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Score, classify, rate and price the unlabelled applications, and write them to ``scores``.

    Requires a saved model, those applications and the six history tables, but no labelled data.
    """
    model, inputs = _load(
        spark, input_dir, schemas.UNLABELLED_APPLICATIONS, model_dir, model_id
    )
    scores = model.score(inputs).select(
        APPLICANT_ID,
        lit(model.model_id).cast("bigint").alias("model_id"),
        *map(score_column, [*model.boosters, STACK]),
        "prediction",
    )
    priced_df = with_rating_and_profit(scores, policy, score_column(STACK))
    return write_table(
        priced_df,
        f"{resolve_output_folder(spark, output_dir, 'scored-applications')}/scores",
    )


@job
def decline_reasons(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    model_id: int | None = None,
    max_reasons: int = MAX_REASONS,
) -> DataFrame:
    """Write the features that contribute most to each predicted default to ``reasons``."""
    model, inputs = _load(
        spark, input_dir, schemas.UNLABELLED_APPLICATIONS, model_dir, model_id
    )
    reasons = top_reasons(model, inputs, max_reasons)
    return write_table(
        reasons,
        f"{resolve_output_folder(spark, output_dir, 'decline-reasons')}/reasons",
    )


@job
def prediction_change_importance(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    model_id: int | None = None,
) -> DataFrame:
    """Compute each boosted model's prediction-change feature importance on labelled applicants.

    The ten most important features of each model are written to ``top_features``.
    """
    model, inputs = _load(
        spark, input_dir, schemas.LABELLED_APPLICATIONS, model_dir, model_id
    )
    importances = prediction_changes(model, inputs)
    top_features_df = top_features(importances.withColumnRenamed("member_name", MODEL))
    output_path = resolve_output_folder(spark, output_dir, "prediction-changes")
    write_table(
        top_features_df.withColumnRenamed(MODEL, "member_name"),
        f"{output_path}/top_features",
    )
    return importances


def _load(
    spark: SparkSession,
    input_dir: str,
    spec: schemas.TableSpec,
    model_dir: str | None,
    model_id: int | None,
) -> tuple[SavedModel, DataFrame]:
    """Load the model and build its inputs for one application table.

    Validates that all required tables and features exist before building the inputs.
    """
    specs = [spec, *schemas.HISTORY_TABLES]
    require_tables(spark, input_dir, specs)
    model = SavedModel.load(spark, model_dir or input_dir, model_id)
    tables = load_tables(spark, input_dir, specs)
    applications = tables[spec.name]
    model.require_features(feature_table_columns(applications))
    inputs = model.inputs(
        applicant_features(applications, build_history_features(tables, applications))
    )
    # Each row is scored by hundreds of trees, so use more partitions than the data size suggests.
    return model, materialize(
        inputs.repartition(get_shuffle_partitions(spark), APPLICANT_ID)
    )

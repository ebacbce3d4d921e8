"""Streaming enrichment and scoring. Each application is appended to the output exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.columns import APPLICANT_ID, RATING, SCORE, TARGET
from riskloom.functions.pricing import CURRENT_POLICY, LendingPolicy
from riskloom.jobs import job
from riskloom.models.boosting import FULL, BoostingSettings
from riskloom.models.scoring_model import ScoringModel
from riskloom.models.vectors import DEFAULT_FIT_LIMITS, FitLimits
from riskloom.operators.applicants import DERIVED_FEATURES, applicant_features
from riskloom.operators.history import HISTORY_FEATURES, build_history_features
from riskloom.operators.portfolio import with_rating_and_profit
from riskloom.operators.score_tables import score_column
from riskloom.plans.application_models import fit_application_model
from riskloom.sources import files, schemas
from riskloom.sources.bucketed_table import BucketedTable
from riskloom.sources.dataset import PARQUET, load_table, load_tables, require_tables
from riskloom.sources.sinks import read_parameters, write_parameters
from riskloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from riskloom.workspace import resolve_output_folder

_SCORED_SCHEMA = (
    f"{APPLICANT_ID} bigint, {SCORE} double, {RATING} string, expected_profit double"
)
_BATCH = "batch_id"


@job
def stream_application_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Append each incoming application's derived and history features to ``features``.

    The first run aggregates the history tables into ``history``, which later runs reuse; new
    history requires a new output folder. Each micro-batch reads only its applicants' buckets.
    """
    applications = stream.read(spark, input_dir, schemas.UNLABELLED_APPLICATIONS)
    folder = resolve_output_folder(spark, output_dir, "application-features")
    if not BucketedTable.exists(spark, f"{folder}/history"):
        tables = load_tables(spark, input_dir, schemas.HISTORY_TABLES)
        BucketedTable.write(
            build_history_features(tables), APPLICANT_ID, f"{folder}/history"
        )
    history = BucketedTable(spark, f"{folder}/history")
    columns = [APPLICANT_ID, *DERIVED_FEATURES, *HISTORY_FEATURES]

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return applicant_features(batch_df, history.rows_of(batch_df)).select(columns)

    schema = applicant_features(applications, history.read()).select(columns).schema
    return _write_stream_batches(
        applications, enrich_batch, schema, stream, folder, "features"
    )


@job
def stream_application_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM_SETTINGS,
    booster: BoostingSettings = FULL,
    limits: FitLimits = DEFAULT_FIT_LIMITS,
    policy: LendingPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Append each incoming application's score, rating and expected profit to ``scores``.

    The first run trains a model on the labelled applications and saves it to ``model``. Every
    run then loads that model, so a restart neither refits it nor changes any score. The stream's
    schema consists of the columns that the model was trained on.
    """
    spec = schemas.UNLABELLED_APPLICATIONS
    require_tables(spark, input_dir, [spec], [PARQUET])
    folder = resolve_output_folder(spark, output_dir, "application-scores")
    if not ScoringModel.is_saved(spark, f"{folder}/model"):
        train_df = load_table(spark, input_dir, schemas.LABELLED_APPLICATIONS)
        column_types = train_df.drop(TARGET).dtypes
        write_parameters(
            spark, column_types, "name string, type string", f"{folder}/columns"
        )
        fit_application_model(train_df, [booster], limits).save(
            spark, f"{folder}/model"
        )
    model = ScoringModel.load(spark, f"{folder}/model")
    stream_spec = replace(spec, types=dict(read_parameters(spark, f"{folder}/columns")))
    applications = stream.read(spark, input_dir, stream_spec)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scores = model.score(batch_df).withColumnRenamed(
            score_column(booster.name), SCORE
        )
        return with_rating_and_profit(scores, policy)

    return _write_stream_batches(
        applications, score_batch, _SCORED_SCHEMA, stream, folder, "scores"
    )


def _write_stream_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType | str,
    stream: StreamSettings,
    folder: str,
    table_name: str,
) -> DataFrame:
    """Run the stream, writing each transformed micro-batch to its own partition of ``table_name``.

    Writes are idempotent: a micro-batch replayed after a restart overwrites its partition.
    """
    spark = stream_df.sparkSession
    path = f"{folder}/{table_name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(batch_df).write.parquet(
            f"{path}/{_BATCH}={batch_id}", mode="overwrite"
        )

    files.make_directory(spark, path)
    stream.run(stream_df.writeStream.foreachBatch(write_batch), folder)
    return spark.read.schema(schema).parquet(path).drop(_BATCH)

"""Incrementally update the portfolio report from a stream of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import MODEL, SET
from riskloom.functions.pricing import CURRENT_POLICY, LendingPolicy
from riskloom.jobs import job
from riskloom.operators.portfolio import loss_by_rating, with_rating
from riskloom.sources import schemas
from riskloom.sources.load_log import LogStructuredTable
from riskloom.sources.sinks import create_parameter_df
from riskloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from riskloom.workspace import materialize, resolve_output_folder


@job
def stream_portfolio_loss(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM_SETTINGS,
    policy: LendingPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Maintain portfolio size and expected loss by model, set and rating in ``portfolio``.

    Spark's state store holds the running totals, five per model and set, and each micro-batch
    publishes the full report atomically. Changing the policy requires a new output folder.
    """
    scores = stream.read(spark, input_dir, schemas.SCORE_LOG)
    report = loss_by_rating(
        with_rating(scores, policy.scale), [MODEL, SET], policy.terms
    )
    folder = resolve_output_folder(spark, output_dir, "portfolio-loss")
    report_log = _report_log(spark, folder)

    def publish_report(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is computed, so materialize replayed batches too.
        report_log.add(batch_id, materialize(batch_df))

    stream.run(
        report.writeStream.outputMode("complete").foreachBatch(publish_report), folder
    )
    return report_log.read(
        otherwise=create_parameter_df(spark, [], report.schema.toDDL())
    )


@job
def current_portfolio_loss(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest complete portfolio report. Safe to call while the stream is running."""
    return _report_log(spark, output_dir).read()


def _report_log(spark: SparkSession, folder: str) -> LogStructuredTable:
    return LogStructuredTable(spark, f"{folder}/portfolio", merge=None)

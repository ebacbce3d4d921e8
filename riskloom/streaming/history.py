"""Incrementally update history features from streaming input.

Each micro-batch is aggregated by key and appended to a :class:`LogStructuredTable` without reading
the stored totals or any other table. The totals are order-independent, so late data needs no
special handling; a hot key produces one row per task; and the state can exceed executor memory.

Features are computed from the totals at read time, using the current application and bureau
tables. The ``current_*`` jobs can do this while a stream is running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import APPLICANT_ID
from riskloom.jobs import job
from riskloom.operators import history
from riskloom.operators.applicants import filter_to_applicants
from riskloom.operators.history import INSTALLMENT_ROLLUP
from riskloom.sources import schemas
from riskloom.sources.dataset import load_tables, require_tables
from riskloom.sources.load_log import LogStructuredTable
from riskloom.sources.sinks import create_parameter_df
from riskloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from riskloom.workspace import resolve_output_folder


@dataclass(frozen=True)
class _StreamingAggregation:
    """A source table with functions to aggregate each micro-batch and merge the partial totals."""

    table: schemas.TableSpec
    of_batch: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def follow(
        self, spark: SparkSession, input_dir: str, folder: str, stream: StreamSettings
    ):
        """Run the stream, appending the totals of each unprocessed micro-batch."""
        log = LogStructuredTable(spark, f"{folder}/totals", self.merge)
        writer = stream.read(spark, input_dir, self.table).writeStream
        stream.run(
            writer.foreachBatch(
                lambda df, batch_id: log.add(batch_id, self.of_batch(df))
            ),
            folder,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the merged totals of all processed micro-batches."""
        empty_df = self.of_batch(create_parameter_df(spark, [], self.table.schema))
        return LogStructuredTable(spark, f"{folder}/totals", self.merge).read(
            otherwise=empty_df
        )


_INSTALLMENT_AGGREGATION = _StreamingAggregation(
    schemas.INSTALLMENTS,
    INSTALLMENT_ROLLUP.totals,
    lambda totals: totals.groupBy(APPLICANT_ID).agg(
        *INSTALLMENT_ROLLUP.merged_totals()
    ),
)
_BUREAU_BALANCE_AGGREGATION = _StreamingAggregation(
    schemas.BUREAU_BALANCE, history.credit_totals, history.merge_credit_totals
)
_CREDIT_LOOKUP_TABLES = (*schemas.APPLICATION_TABLES, schemas.BUREAU)


@job
def stream_installment_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Update each applicant's payment features as payments arrive, in any order."""
    require_tables(spark, input_dir, schemas.APPLICATION_TABLES)
    folder = resolve_output_folder(spark, output_dir, "installment-features")
    _INSTALLMENT_AGGREGATION.follow(spark, input_dir, folder, stream)
    return current_installment_features(spark, input_dir, folder)


@job
def current_installment_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return one row of payment features per applicant from the data processed so far."""
    features = INSTALLMENT_ROLLUP.with_features(
        _INSTALLMENT_AGGREGATION.read(spark, output_dir)
    )
    applications = load_tables(spark, input_dir, schemas.APPLICATION_TABLES)
    return filter_to_applicants(features, applications)[
        APPLICANT_ID, *INSTALLMENT_ROLLUP.feature_names
    ]


@job
def stream_balance_per_applicant(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    stream: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Update each applicant's bureau balance features as monthly balance records arrive."""
    require_tables(spark, input_dir, _CREDIT_LOOKUP_TABLES)
    folder = resolve_output_folder(spark, output_dir, "balance-features")
    _BUREAU_BALANCE_AGGREGATION.follow(spark, input_dir, folder, stream)
    return current_balance_features(spark, input_dir, folder)


@job
def current_balance_features(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return one row of bureau balance features per applicant from the data processed so far.

    The means are null until a balance record arrives for one of the applicant's credits.
    """
    tables = load_tables(spark, input_dir, _CREDIT_LOOKUP_TABLES)
    balances = history.finalize_credit_totals(
        _BUREAU_BALANCE_AGGREGATION.read(spark, output_dir)
    )
    means = history.aggregate_applicant_balances(tables[schemas.BUREAU.name], balances)
    return filter_to_applicants(means, tables)

"""Jobs that build applicant features from the applications and the six history tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.columns import APPLICANT_ID, BUREAU_CREDIT_ID, SOURCE, TARGET
from riskloom.functions.missing import nan_to_null
from riskloom.functions.sql_text import array_of, quoted
from riskloom.jobs import job
from riskloom.operators import applicants, history
from riskloom.operators.frames import (
    CATEGORICAL,
    NUMERIC,
    feature_array_sql,
    feature_names,
    union_all,
    union_with_source,
)
from riskloom.operators.lookup import join_lookup
from riskloom.operators.profiling import table_shapes
from riskloom.sources import schemas
from riskloom.sources.dataset import load_tables
from riskloom.sources.sinks import write_table, write_tables
from riskloom.workspace import make_unique_path, resolve_output_folder

logger = logging.getLogger(__name__)


@job
def application_derived_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the eight ratio, interaction and age features for each application."""
    sources = applicants.applications_by_source(
        _load_with_applications(spark, input_dir)
    )
    columns = [APPLICANT_ID, *applicants.DERIVED_FEATURES]
    features_by_source = {
        source: applicants.with_derived_features(applications_df).select(columns)
        for source, applications_df in sources.items()
    }
    return union_with_source(features_by_source, SOURCE)


@job
def bureau_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate credits at other lenders per applicant: count, mean amount and mean opening day."""
    return _build_rollup_features(
        spark, input_dir, schemas.BUREAU, history.BUREAU_ROLLUP
    )


@job
def previous_application_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate previous applications per applicant: count, mean amount and down-payment rate."""
    rollup = history.PREVIOUS_APPLICATION_ROLLUP
    return _build_rollup_features(
        spark, input_dir, schemas.PREVIOUS_APPLICATIONS, rollup
    )


@job
def installment_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate installments per applicant: count, mean payment and mean days past due.

    Days past due are also averaged over each applicant's last three rows in file order.
    """
    return _build_rollup_features(
        spark, input_dir, schemas.INSTALLMENTS, history.INSTALLMENT_ROLLUP
    )


@job
def pos_cash_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly loan snapshots per applicant: count, overdue rate and mean term."""
    return _build_rollup_features(
        spark, input_dir, schemas.POS_CASH, history.POS_CASH_ROLLUP
    )


@job
def credit_card_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly card snapshots per applicant: count, mean utilization and mean payment."""
    return _build_rollup_features(
        spark, input_dir, schemas.CREDIT_CARDS, history.CREDIT_CARD_ROLLUP
    )


@job
def recent_payment_lateness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute days past due over each applicant's three latest installments by due date."""
    tables = _load_with_applications(spark, input_dir, schemas.INSTALLMENTS)
    lateness_df = history.recent_lateness(tables[schemas.INSTALLMENTS.name])
    return applicants.filter_to_applicants(lateness_df, tables)


@job
def balance_per_credit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the earliest month and closed-status ratio for each credit held by an applicant."""
    tables, balances_df = _load_credit_balances(spark, input_dir)
    return balances_df.join(
        _filter_applicant_credits(tables).select(BUREAU_CREDIT_ID).distinct(),
        BUREAU_CREDIT_ID,
        "left_semi",
    )


@job
def credits_with_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join applicants' bureau records to the per-credit balance aggregates."""
    tables, balances_df = _load_credit_balances(spark, input_dir)
    credits_df = history.join_credit_balances(
        nan_to_null(_filter_applicant_credits(tables)), balances_df
    )
    return credits_df.select(*schemas.BUREAU.required, *history.BALANCE_FEATURES)


@job
def balance_per_applicant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly bureau balances per credit, then average the results per applicant."""
    tables, balances_df = _load_credit_balances(spark, input_dir)
    applicant_balances_df = history.aggregate_applicant_balances(
        tables[schemas.BUREAU.name], balances_df
    )
    return applicants.filter_to_applicants(applicant_balances_df, tables)


@job
def history_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report counts and default rates of applicants with and without rows in each history table."""
    return applicants.compute_history_coverage(load_tables(spark, input_dir))


@job
def applicant_history_filter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each history table filtered to applicants and return a row count reconciliation."""
    tables = load_tables(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir, "applicant-history")
    filtered_tables = write_tables(applicants.applicant_history(tables), output_path)

    def reconcile_row_counts(name: str) -> DataFrame:
        join_key = applicants.get_history_join_key(name)
        input_counts_df = tables[name].selectExpr("count(*) AS n_rows")
        output_counts_df = filtered_tables[name].selectExpr(
            "count(*) AS n_kept", f"count(DISTINCT {join_key}) AS n_keys"
        )
        return union_all([input_counts_df, output_counts_df]).selectExpr(
            "sum(n_rows) AS n_rows",
            "sum(n_kept) AS n_kept",
            "sum(n_rows) - sum(n_kept) AS n_dropped",
            "sum(n_keys) AS n_keys_kept",
        )

    return union_with_source(
        {name: reconcile_row_counts(name) for name in filtered_tables}, "table_name"
    )


@job
def applicant_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide applicant tables: application columns, derived and history features.

    The ``train`` and ``test`` tables have one column per feature, and ``shapes`` holds their row and
    column counts. The returned DataFrame packs the numeric, string and derived application features
    into three arrays.
    """
    tables = load_tables(spark, input_dir)
    output_path = resolve_output_folder(spark, output_dir, "applicant-features")
    feature_tables = write_tables(applicants.feature_tables(tables), output_path)
    report_shapes(feature_tables, f"{output_path}/shapes")
    combined_df = union_with_source(feature_tables, SOURCE)
    applications_df = combined_df.drop(
        SOURCE, *applicants.DERIVED_FEATURES, *history.HISTORY_FEATURES
    )
    string_array_sql = array_of(
        map(quoted, feature_names(applications_df, CATEGORICAL))
    )
    return combined_df.selectExpr(
        SOURCE,
        APPLICANT_ID,
        TARGET,
        f"{feature_array_sql(feature_names(applications_df, NUMERIC))} AS numeric_features",
        f"CAST({string_array_sql} AS ARRAY<STRING>) AS string_features",
        f"{feature_array_sql(list(applicants.DERIVED_FEATURES))} AS derived_features",
        *history.HISTORY_FEATURES,
    )


@job
def feature_table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row and column counts of both feature tables as a check before training."""
    # History features are left joined with at most one row per applicant, so null placeholders
    # give the same shape without scanning the history tables.
    null_columns = dict.fromkeys(
        [*applicants.DERIVED_FEATURES, *history.HISTORY_FEATURES], lit(None)
    )
    sources = applicants.align_application_schemas(load_tables(spark, input_dir))
    return table_shapes(
        {name: df.withColumns(null_columns) for name, df in sources.items()}
    )


def build_feature_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize the feature tables in the shared folder for reuse and return them by source."""
    spark = tables[schemas.LABELLED_APPLICATIONS.name].sparkSession
    return write_tables(
        applicants.feature_tables(tables), make_unique_path(spark, "feature-tables")
    )


def report_shapes(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write and log the number of rows and columns of each table."""
    for shape in write_table(table_shapes(tables), path).collect():
        logger.info("Feature table %s has %d rows and %d columns", *shape)


def _load_with_applications(
    spark: SparkSession, input_dir: str, *specs: schemas.TableSpec
) -> dict[str, DataFrame]:
    return load_tables(spark, input_dir, [*schemas.APPLICATION_TABLES, *specs])


def _build_rollup_features(
    spark: SparkSession, input_dir: str, spec: schemas.TableSpec, rollup: history.Rollup
) -> DataFrame:
    # Aggregate before filtering so the join processes one row per ID instead of the full history.
    tables = _load_with_applications(spark, input_dir, spec)
    return applicants.filter_to_applicants(rollup.features(tables[spec.name]), tables)


def _load_credit_balances(
    spark: SparkSession, input_dir: str
) -> tuple[dict[str, DataFrame], DataFrame]:
    tables = _load_with_applications(
        spark, input_dir, schemas.BUREAU, schemas.BUREAU_BALANCE
    )
    return tables, history.aggregate_credit_balances(
        tables[schemas.BUREAU_BALANCE.name]
    )


def _filter_applicant_credits(tables: Mapping[str, DataFrame]) -> DataFrame:
    applicant_keys_df = applicants.distinct_applicant_keys(tables)
    return join_lookup(
        tables[schemas.BUREAU.name], applicant_keys_df, [APPLICANT_ID], "left_semi"
    )

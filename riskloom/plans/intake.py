"""Jobs that validate, profile and ingest input files before feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import job
from riskloom.operators import deliveries
from riskloom.operators.frames import union_all
from riskloom.operators.profiling import (
    profile_columns,
    feature_count_exprs,
    report_rows_sql,
)
from riskloom.sources import dataset, schemas
from riskloom.sources.csv_records import read_records_for_count, read_header
from riskloom.sources.sinks import write_table, write_tables
from riskloom.workspace import map_concurrently, resolve_output_folder


@job
def dataset_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each input table's row count (0 if missing) and the expected feature counts."""

    def build_table_report(spec: schemas.TableSpec) -> DataFrame:
        df, column_count = _read_with_column_count(
            spark, dataset.find_table(spark, input_dir, spec)
        )
        sections = {"tables": {spec.name: "n_rows"}}
        if spec is schemas.LABELLED_APPLICATIONS:
            sections["features"] = feature_count_exprs(f"nullif({column_count}, 0)")
        return df.selectExpr("count(*) AS n_rows").selectExpr(report_rows_sql(sections))

    return union_all(
        map_concurrently(spark, build_table_report, schemas.REQUIRED_INPUTS)
    )


@job
def load_csv_dataset(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight CSV inputs into typed Parquet tables, and profile every loaded column.

    The output folder is itself a valid input folder for the other jobs.
    """
    paths = dataset.require_tables(
        spark, input_dir, schemas.REQUIRED_INPUTS, [dataset.CSV]
    )
    output_path = resolve_output_folder(spark, output_dir, "dataset")

    def read_input_table(spec: schemas.TableSpec) -> DataFrame:
        return dataset.read_table(spark, paths[spec.name], spec)

    tables = dict(
        zip(paths, map_concurrently(spark, read_input_table, schemas.REQUIRED_INPUTS))
    )
    return profile_columns(
        tables, lambda name, df: write_table(df, f"{output_path}/{name}.parquet")
    )


@job
def required_files_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each delivery for the eight required files and report the first missing one."""
    return deliveries.find_missing_files(_load_lines(spark, input_dir))


@job
def delivery_statistics_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report line and feature counts for each delivery, including incomplete ones."""
    return deliveries.compute_delivery_statistics(_load_lines(spark, input_dir))


@job
def csv_header_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the column names from each input file's header."""
    return deliveries.header_fields(_load_lines(spark, input_dir))


@job
def csv_record_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each input file's physical line count with its parsed record count."""
    return deliveries.count_records(_load_lines(spark, input_dir))


@job
def csv_type_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each CSV column's data type, which determines whether it is numeric or categorical."""
    return deliveries.infer_column_types(_load_lines(spark, input_dir))


@job
def csv_payment_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each applicant's payment features directly from the raw CSV lines."""
    return deliveries.build_payment_features(_load_lines(spark, input_dir))


@job
def csv_application_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the application CSV lines and return each with its validation status.

    Writes valid, typed rows to ``accepted`` and the raw text of invalid rows to ``quarantine``.
    """
    validated_df = deliveries.validate_applications(_load_lines(spark, input_dir))
    accepted_condition = f"verdict = '{deliveries.ACCEPTED}'"
    rejected_df = validated_df.filter(f"NOT {accepted_condition}")
    outputs = {
        "accepted": validated_df.filter(accepted_condition).drop(
            "verdict", "line_text"
        ),
        "quarantine": rejected_df.select(*deliveries.LINE_KEY, "verdict", "line_text"),
    }
    write_tables(
        outputs, resolve_output_folder(spark, output_dir, "application-intake")
    )
    return validated_df.drop("line_text")


def _load_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return dataset.load_table(spark, input_dir, schemas.DELIVERED_LINES)


def _read_with_column_count(
    spark: SparkSession, path: str | None
) -> tuple[DataFrame, int]:
    """Return a table's rows and column count without validating its contents."""
    if path is None:
        return spark.range(0), 0
    if dataset.is_csv(path):
        return read_records_for_count(spark, path), len(read_header(spark, path))
    df = spark.read.parquet(path)
    return df, len(df.columns)

"""Audit and parse raw CSV deliveries, represented as one row per physical line.

``lines`` has the columns ``delivery_id``, ``file_name``, ``line_no`` and ``line_text``. Line 1 of a
file is its header. A data line is *blank* if it contains only spaces, *malformed* if it has invalid
quoting or more fields than the header, and otherwise a *record*. A file whose header is missing,
blank or incorrectly quoted has no columns and therefore no records.

Lines are parsed within their input partitions. No step shuffles a whole file or delivery into a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.columns import APPLICANT_ID, ROW_NUMBER, TARGET
from riskloom.functions import csv_text
from riskloom.functions.sql_text import array_of
from riskloom.functions.type_inference import infer_column_type, infer_value_kind
from riskloom.operators.history import INSTALLMENT_ROLLUP
from riskloom.operators.lookup import join_lookup
from riskloom.operators.profiling import feature_count_exprs, report_rows_sql
from riskloom.sources import schemas
from riskloom.workspace import materialize, run_concurrently

DELIVERY = "delivery_id"
FILE_KEY = (DELIVERY, "file_name")
LINE_KEY = (*FILE_KEY, "line_no")
ACCEPTED = "ok"

REQUIRED_FILES = tuple(spec.csv_name for spec in schemas.REQUIRED_INPUTS)
APPLICATION_FILES = tuple(spec.csv_name for spec in schemas.APPLICATION_TABLES)
INTAKE_TYPES = {
    name: schemas.LABELLED_APPLICATIONS.types[name]
    for name in schemas.LABELLED_APPLICATIONS.required
}
_IS_LABELLED = f"file_name = '{schemas.LABELLED_APPLICATIONS.csv_name}'"


def find_missing_files(lines: DataFrame) -> DataFrame:
    """Count the missing required files in each delivery and report the first one."""
    missing_files_sql = array_of(
        f"IF(bool_or(file_name = '{name}'), NULL, '{name}')" for name in REQUIRED_FILES
    )
    deliveries = lines.groupBy(DELIVERY).agg(
        expr(f"array_compact({missing_files_sql}) AS absent")
    )
    return deliveries.selectExpr(
        DELIVERY,
        "array_size(absent) AS n_absent",
        "get(absent, 0) AS first_absent",
        "array_size(absent) = 0 AS is_complete",
    )


def header_fields(lines: DataFrame) -> DataFrame:
    """Return the position and name of each column in every required file."""
    return _parse_headers(lines, REQUIRED_FILES).selectExpr(
        *FILE_KEY, "posexplode(names) AS (position, column_name)"
    )


def compute_delivery_statistics(lines: DataFrame) -> DataFrame:
    """Report each delivery's feature counts and the number of data lines per required file."""
    line_counts = lines.groupBy(DELIVERY).agg(
        *(
            expr(f"count_if(file_name = '{name}') AS `{name}`")
            for name in REQUIRED_FILES
        )
    )
    column_counts = _parse_headers(
        lines, [schemas.LABELLED_APPLICATIONS.csv_name]
    ).select(DELIVERY, "n_columns")
    sections = {
        "tables": {name: f"greatest(`{name}` - 1, 0)" for name in REQUIRED_FILES},
        "features": feature_count_exprs("n_columns"),
    }
    return line_counts.join(column_counts, DELIVERY, "left").selectExpr(
        DELIVERY, report_rows_sql(sections)
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Count data lines, blank and malformed lines, records and short records per required file.

    Lines are pre-aggregated by field count, which avoids joining each line to its header.
    """
    line_counts = (
        _split_lines(lines, REQUIRED_FILES)
        .groupBy(*FILE_KEY, expr("line_no > 1 AS in_body"), "is_blank", "n_fields")
        .agg(expr("count(*) AS n"))
    )
    header_width = F.max(expr("IF(in_body OR is_blank, NULL, n_fields)"))
    counts_with_width = line_counts.withColumn(
        "n_columns", header_width.over(Window.partitionBy(*FILE_KEY))
    )
    is_record = "NOT is_blank AND coalesce(n_fields <= n_columns, false)"
    conditions = {
        "n_lines": "true",
        "n_blank": "is_blank",
        "n_malformed": f"NOT is_blank AND NOT ({is_record})",
        "n_records": is_record,
        "n_short": f"{is_record} AND n_fields < n_columns",
    }
    count_exprs = (
        f"sum(IF(in_body AND {condition}, n, 0)) AS {name}"
        for name, condition in conditions.items()
    )
    return counts_with_width.groupBy(*FILE_KEY).agg(*map(expr, count_exprs))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type and count its present and missing values in every required file.

    Values are pre-aggregated by their line's field count, so the header only needs to be joined
    to those totals to exclude lines with too many fields.
    """
    totals = (
        _parse_data_lines(lines, REQUIRED_FILES)
        .selectExpr(
            *FILE_KEY, "n_fields", "posexplode_outer(fields) AS (position, field)"
        )
        .selectExpr("*", f"{csv_text.unquote_field('field')} AS text")
        .selectExpr("*", f"{csv_text.value_or_null('text')} AS value")
        .groupBy(*FILE_KEY, "position", "n_fields")
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(value) AS n_values"),
            expr(f"max({infer_value_kind('value')}) AS kind"),
        )
    )
    columns = _parse_headers(lines, REQUIRED_FILES).selectExpr(
        *FILE_KEY, "n_columns", "posexplode(names) AS (position, column_name)"
    )
    record_filter = "FILTER (WHERE n_fields <= n_columns)"
    column_stats = (
        columns.join(totals, [*FILE_KEY, "position"], "left")
        .groupBy(*FILE_KEY, "position", "column_name")
        .agg(
            expr(f"coalesce(sum(n_lines) {record_filter}, 0) AS n_reaching"),
            expr(f"coalesce(sum(n_values) {record_filter}, 0) AS n_values"),
            expr(f"max(kind) {record_filter} AS kind"),
        )
    )
    # Every record has a field for the first column, so the maximum is the file's record count.
    n_records = F.max("n_reaching").over(Window.partitionBy(*FILE_KEY))
    return column_stats.withColumn("n_records", n_records).selectExpr(
        *FILE_KEY,
        "position",
        "column_name",
        "n_values",
        "n_records - n_values AS n_missing",
        f"{infer_column_type('kind', 'n_values', 'n_records')} AS inferred_type",
    )


def validate_applications(lines: DataFrame) -> DataFrame:
    """Return each non-blank application line's ``verdict``, raw text and, if 'ok', typed values.

    ``verdict`` is the first match among 'malformed', 'bad_number', 'missing_required',
    'bad_target', 'repeated_id' (an earlier accepted line in the file has the same ID) and 'ok'.
    """
    validated = materialize(_apply_row_level_checks(lines))
    duplicate_ids = (
        validated.filter(f"verdict = '{ACCEPTED}'")
        .groupBy(*FILE_KEY, APPLICANT_ID)
        .agg(expr("min(line_no) AS first_line"), expr("count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    is_duplicate = f"verdict = '{ACCEPTED}' AND line_no > first_line"
    flagged = join_lookup(
        validated, duplicate_ids, [*FILE_KEY, APPLICANT_ID], "left"
    ).withColumn("verdict", expr(f"IF({is_duplicate}, 'repeated_id', verdict)"))
    value_exprs = (
        f"CAST(IF(verdict = '{ACCEPTED}', {name}, NULL) AS {data_type}) AS {name}"
        for name, data_type in INTAKE_TYPES.items()
    )
    return flagged.selectExpr(*LINE_KEY, "verdict", *value_exprs, "line_text")


def build_payment_features(lines: DataFrame) -> DataFrame:
    """Build payment features per delivery and applicant.

    The last three payments are determined by line order. Non-numeric fields are treated as
    missing. Payments with no matching application in the same delivery are excluded.
    """
    numeric_cols = [
        "sk_id_prev",
        "days_instalment",
        "days_entry_payment",
        "amt_payment",
    ]
    keys = [DELIVERY, APPLICANT_ID]
    applicant_id_expr = f"{csv_text.as_integer(APPLICANT_ID)} AS {APPLICANT_ID}"

    def parse_payments() -> DataFrame:
        raw_fields = _extract_named_fields(
            lines, [schemas.INSTALLMENTS.csv_name], [APPLICANT_ID, *numeric_cols]
        )
        numeric_exprs = (
            f"{csv_text.as_number(name)} AS {name}" for name in numeric_cols
        )
        return materialize(
            raw_fields.selectExpr(
                DELIVERY, applicant_id_expr, f"line_no AS {ROW_NUMBER}", *numeric_exprs
            )
        )

    def parse_applicant_keys() -> DataFrame:
        raw_fields = _extract_named_fields(lines, APPLICATION_FILES, [APPLICANT_ID])
        return materialize(
            raw_fields.selectExpr(DELIVERY, applicant_id_expr).distinct()
        )

    payments, applicant_keys = run_concurrently(
        lines.sparkSession, parse_payments, parse_applicant_keys
    )
    return INSTALLMENT_ROLLUP.features(payments, keys).join(
        applicant_keys, keys, "left_semi"
    )


def _split_lines(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Split each line of the given files into raw ``fields``, or null if its quoting is invalid."""
    return (
        lines.filter(col("file_name").isin(*file_names))
        .selectExpr(
            "*", f"{csv_text.clean_line('line_text', 'line_no = 1')} AS content"
        )
        .selectExpr("*", f"{csv_text.split_raw_fields('content')} AS fields")
        .selectExpr(
            "*", "trim(content) = '' AS is_blank", "array_size(fields) AS n_fields"
        )
    )


def _parse_headers(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return the column ``names`` of each file that has a valid header."""
    headers = _split_lines(lines.filter("line_no = 1"), file_names)
    return headers.filter("NOT is_blank AND fields IS NOT NULL").selectExpr(
        *FILE_KEY,
        "n_fields AS n_columns",
        f"transform(fields, field -> {csv_text.unquote_field('field')}) AS names",
    )


def _parse_data_lines(lines: DataFrame, file_names: Sequence[str]) -> DataFrame:
    return _split_lines(lines.filter("line_no > 1"), file_names).filter("NOT is_blank")


def _extract_named_fields(
    lines: DataFrame, file_names: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Extract the named fields from each non-blank data line as strings and add ``is_record``.

    Names are upper-cased to match the header. A value is null if the field is missing or the line
    is not a record.
    """
    column_positions = _parse_headers(lines, file_names).selectExpr(
        *FILE_KEY,
        "n_columns",
        *(
            f"int(array_position(names, '{name.upper()}')) - 1 AS {name}_at"
            for name in names
        ),
    )
    base_cols = [*LINE_KEY, "line_text", "is_record"]
    return (
        join_lookup(
            _parse_data_lines(lines, file_names), column_positions, FILE_KEY, "left"
        )
        .selectExpr("*", "coalesce(n_fields <= n_columns, false) AS is_record")
        .selectExpr(
            *base_cols,
            *(f"IF(is_record, get(fields, {n}_at), NULL) AS {n}" for n in names),
        )
        .selectExpr(
            *base_cols, *(f"{csv_text.unquote_field(name)} AS {name}" for name in names)
        )
        .selectExpr(
            *base_cols, *(f"{csv_text.value_or_null(name)} AS {name}" for name in names)
        )
    )


def _apply_row_level_checks(lines: DataFrame) -> DataFrame:
    """Parse each application line and set ``verdict`` using only row-level validation rules."""
    raw_fields = _extract_named_fields(lines, APPLICATION_FILES, list(INTAKE_TYPES))
    raw_fields = raw_fields.withColumn(
        TARGET, expr(f"IF({_IS_LABELLED}, {TARGET}, NULL)")
    )
    parsers = {
        name: csv_text.as_number if data_type == "double" else csv_text.as_integer
        for name, data_type in INTAKE_TYPES.items()
    }
    parsed = raw_fields.selectExpr(
        *LINE_KEY,
        "line_text",
        "is_record",
        *(f"{name} IS NOT NULL AS has_{name}" for name in parsers),
        *(f"{parse(name)} AS {name}" for name, parse in parsers.items()),
    )
    has_parse_error = " OR ".join(f"has_{name} AND {name} IS NULL" for name in parsers)
    verdict_sql = f"""CASE
        WHEN NOT is_record THEN 'malformed'
        WHEN {has_parse_error} THEN 'bad_number'
        WHEN {APPLICANT_ID} IS NULL OR days_birth IS NULL THEN 'missing_required'
        WHEN {_IS_LABELLED} AND NOT coalesce({TARGET} IN (0, 1), false) THEN 'bad_target'
        ELSE '{ACCEPTED}' END"""
    return parsed.selectExpr(
        *LINE_KEY, f"{verdict_sql} AS verdict", *parsers, "line_text"
    )

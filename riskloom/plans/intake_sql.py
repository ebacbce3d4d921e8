"""DuckDB reference queries for the intake jobs, run on views named after the input tables."""

from riskloom.functions.csv_text import MISSING_TOKENS
from riskloom.sources.schemas import REQUIRED_INPUTS

_FILES = [spec.csv_name for spec in REQUIRED_INPUTS]
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

_PARSING_CTES = rf"""
WITH contents AS (
    SELECT *, regexp_replace(
        CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{{FEFF}}', '') ELSE line_text END,
        '\r$', '') AS content
    FROM csv_lines WHERE file_name IN {tuple(_FILES)}),
lines AS (
    SELECT delivery_id, file_name, line_no, regexp_full_match(content, ' *') AS blank,
        CASE WHEN regexp_full_match(content, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(content || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM contents),
headers AS (
    SELECT delivery_id, file_name, fields AS names
    FROM lines WHERE line_no = 1 AND NOT blank AND fields IS NOT NULL),
header_fields AS (
    SELECT delivery_id, file_name, names, unnest(range(len(names)))::INT AS position,
        unnest(names) AS column_name
    FROM headers),
body AS (
    SELECT *, NOT blank AND coalesce(len(fields) <= len(names), false) AS is_record
    FROM lines LEFT JOIN headers USING (delivery_id, file_name) WHERE line_no > 1),
cells AS (
    SELECT delivery_id, file_name, line_no, position,
        if(list_position(body.names, column_name) = position + 1, column_name, NULL) AS name,
        if(fields[position + 1] IN {MISSING_TOKENS}, NULL, fields[position + 1]) AS text,
        CASE WHEN regexp_full_match(text, '{_NUMBER_PATTERN}') AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
            THEN try_cast(text AS BIGINT) END AS whole
    FROM body JOIN header_fields USING (delivery_id, file_name) WHERE is_record)"""


def _feature_count_rows_sql(column_count_sql: str) -> str:
    return f"""'features' AS section,
        unnest(['main_table_original', 'enhanced_features', 'auxiliary_features',
            'total_before_selection', 'selected_features']) AS item,
        unnest(CASE WHEN {column_count_sql} IS NULL THEN [0, 0, 0, 0, 100]
            ELSE [{column_count_sql} - 2, 8, 18, {column_count_sql} + 24, 100] END)::BIGINT AS value"""


def _extract_field_sql(column: str, value_column: str) -> str:
    return f"max({value_column}) FILTER (WHERE name = '{column.upper()}') AS {column}"


_APPLICATION_COLUMN_COUNT = "(SELECT count(*) AS n FROM (DESCRIBE application_train))"

DATASET_REPORT = " UNION ALL ".join(
    [
        f"SELECT {_feature_count_rows_sql('n')} FROM {_APPLICATION_COLUMN_COUNT}",
        *(
            f"SELECT 'tables', '{spec.name}', count(*) FROM {spec.name}"
            for spec in REQUIRED_INPUTS
        ),
    ]
)

_LINES_PER_REQUIRED_FILE = f"""(
    SELECT delivery_id, file_name, list_position({_FILES}, file_name) AS place, count(line_no) AS n
    FROM (SELECT DISTINCT delivery_id, unnest({_FILES}) AS file_name FROM csv_lines)
    LEFT JOIN csv_lines USING (delivery_id, file_name) GROUP BY delivery_id, file_name)"""

REQUIRED_FILES_CHECK = f"""
SELECT delivery_id, (count(*) FILTER (WHERE n = 0))::INT AS n_absent,
    arg_min(file_name, place) FILTER (WHERE n = 0) AS first_absent, min(n) > 0 AS is_complete
FROM {_LINES_PER_REQUIRED_FILE} GROUP BY delivery_id"""

DELIVERY_STATISTICS_REPORT = f"""{_PARSING_CTES}
SELECT delivery_id, {_feature_count_rows_sql("len(names)")}
FROM (SELECT DISTINCT delivery_id, 'application_train.csv' AS file_name FROM csv_lines)
LEFT JOIN headers USING (delivery_id, file_name)
UNION ALL
SELECT delivery_id, 'tables', file_name, greatest(n - 1, 0) FROM {_LINES_PER_REQUIRED_FILE}"""

CSV_HEADER_SCAN = f"{_PARSING_CTES} SELECT * EXCLUDE (names) FROM header_fields"

CSV_RECORD_COUNTS = f"""{_PARSING_CTES}
SELECT delivery_id, file_name, count(line_no) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
    count(*) FILTER (WHERE NOT blank AND NOT is_record) AS n_malformed,
    count(*) FILTER (WHERE is_record) AS n_records,
    count(*) FILTER (WHERE is_record AND len(fields) < len(names)) AS n_short
FROM (SELECT DISTINCT delivery_id, file_name FROM lines)
LEFT JOIN body USING (delivery_id, file_name) GROUP BY ALL"""

CSV_TYPE_INFERENCE = f"""{_PARSING_CTES}
SELECT delivery_id, file_name, position, column_name, count(text) AS n_values,
    count(line_no) - count(text) AS n_missing,
    CASE WHEN count(line_no) = 0 OR count(number) < count(text) THEN 'string'
        WHEN count(whole) = count(line_no) THEN 'bigint' ELSE 'double' END AS inferred_type
FROM header_fields LEFT JOIN cells USING (delivery_id, file_name, position) GROUP BY ALL"""

_INTEGER_COLUMNS = ["sk_id_curr", "target", "days_birth"]
_DOUBLE_COLUMNS = [
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "amt_income_total",
    "cnt_fam_members",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
]

CSV_APPLICATION_INTAKE = f"""{_PARSING_CTES},
typed AS (
    SELECT delivery_id, file_name, line_no,
        {", ".join(_extract_field_sql(column, "whole") for column in _INTEGER_COLUMNS)},
        {", ".join(_extract_field_sql(column, "number") for column in _DOUBLE_COLUMNS)},
        bool_or(text IS NOT NULL AND (
            name IN {tuple(map(str.upper, _INTEGER_COLUMNS))} AND whole IS NULL
            OR name IN {tuple(map(str.upper, _DOUBLE_COLUMNS))} AND number IS NULL)) AS unreadable
    FROM cells WHERE name <> 'TARGET' OR file_name = 'application_train.csv' GROUP BY ALL),
checked AS (
    SELECT *, CASE
        WHEN NOT is_record THEN 'malformed'
        WHEN unreadable THEN 'bad_number'
        WHEN sk_id_curr IS NULL OR days_birth IS NULL THEN 'missing_required'
        WHEN file_name = 'application_train.csv' AND (target IS NULL OR target NOT IN (0, 1))
            THEN 'bad_target' END AS fault
    FROM body LEFT JOIN typed USING (delivery_id, file_name, line_no)
    WHERE NOT blank AND file_name IN ('application_train.csv', 'application_test.csv')),
judged AS (
    SELECT *, fault IS NULL AND 1 = row_number() OVER (
        PARTITION BY delivery_id, file_name, fault, sk_id_curr ORDER BY line_no) AS ok
    FROM checked)
SELECT delivery_id, file_name, line_no, if(ok, 'ok', coalesce(fault, 'repeated_id')) AS verdict,
    if(ok, sk_id_curr, NULL) AS sk_id_curr, if(ok, target, NULL)::INT AS target,
    {", ".join(f"if(ok, {column}, NULL) AS {column}" for column in [*_DOUBLE_COLUMNS, "days_birth"])}
FROM judged"""

CSV_PAYMENT_FEATURES = f"""{_PARSING_CTES},
payments AS (
    SELECT delivery_id, line_no, {_extract_field_sql("sk_id_curr", "whole")}, {_extract_field_sql("sk_id_prev", "number")},
        {_extract_field_sql("amt_payment", "number")}, {_extract_field_sql("days_instalment", "number")},
        {_extract_field_sql("days_entry_payment", "number")}
    FROM cells WHERE file_name = 'installments_payments.csv' GROUP BY ALL),
applicants AS (
    SELECT delivery_id, whole AS sk_id_curr FROM cells
    WHERE name = 'SK_ID_CURR' AND file_name IN ('application_train.csv', 'application_test.csv')),
kept AS (
    SELECT *, days_entry_payment - days_instalment AS delay, if(delay < 0, 0, delay) AS days_late,
        row_number() OVER (PARTITION BY delivery_id, sk_id_curr ORDER BY line_no DESC) AS recency
    FROM payments SEMI JOIN applicants USING (delivery_id, sk_id_curr))
SELECT delivery_id, sk_id_curr, count(sk_id_prev) AS install_count,
    avg(amt_payment) AS install_amt_mean, avg(days_late) AS install_past_due_mean,
    avg(days_late) FILTER (WHERE recency <= 3) AS install_past_due_last3
FROM kept GROUP BY ALL"""

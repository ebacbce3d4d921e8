"""DuckDB reference queries for the feature jobs, run on views named after the input tables."""

from riskloom.sources.schemas import APPLICATION_FEATURE_TYPES, HISTORY_TABLES

STRING_FEATURES = [
    name for name, dtype in APPLICATION_FEATURE_TYPES.items() if dtype == "string"
]
NUMERIC_FEATURES = [
    name for name in APPLICATION_FEATURE_TYPES if name not in STRING_FEATURES
]


def number(column: str) -> str:
    """Return SQL that casts a numeric column to double and converts NaN to null.

    NaN is detected by string matching because DuckDB 2.0 misses it in ``nullif`` and some
    ``isnan`` filters when reading Parquet files.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column}::DOUBLE)"


APPLICATIONS = """(
    SELECT 'train' AS source, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS source, * FROM application_test)"""

_IS_APPLICANT = f"sk_id_curr IN (SELECT sk_id_curr FROM {APPLICATIONS})"
_IS_APPLICANT_CREDIT = (
    f"sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE {_IS_APPLICANT})"
)
_DELAY = f"({number('days_entry_payment')} - {number('days_instalment')})"
_DAYS_LATE = f"CASE WHEN {_DELAY} < 0 THEN 0 ELSE {_DELAY} END"

APPLICATION_DERIVED_FEATURES = f"""
SELECT source, sk_id_curr,
    {number("amt_credit")} / nullif({number("amt_annuity")} + 1, 0) AS credit_annuity_ratio,
    {number("amt_credit")} / nullif({number("amt_goods_price")} + 1, 0) AS credit_goods_price_ratio,
    {number("amt_income_total")} / nullif({number("cnt_fam_members")} + 1, 0) AS income_per_person,
    {number("ext_source_2")} * {number("ext_source_3")} AS ext_source_interaction,
    {number("amt_credit")} * {number("ext_source_2")} AS credit_ext_source_2,
    trunc(days_birth / -365)::BIGINT AS age_int,
    {number("ext_source_1")} * {number("ext_source_2")} AS ext_source_1_2,
    {number("amt_credit")} * income_per_person AS credit_income_interaction
FROM {APPLICATIONS}"""

BUREAU_FEATURES = f"""
SELECT sk_id_curr, count(*) AS bureau_count,
    avg({number("amt_credit_sum")}) AS bureau_credit_sum_mean,
    avg(days_credit) AS bureau_days_credit_mean
FROM bureau WHERE {_IS_APPLICANT} GROUP BY sk_id_curr"""

BALANCE_PER_CREDIT = f"""
SELECT sk_id_bureau, min(months_balance) AS bureau_balance_min_month,
    avg(CASE WHEN status = 'C' THEN 1 ELSE 0 END) AS bureau_balance_c_status_ratio
FROM bureau_balance WHERE {_IS_APPLICANT_CREDIT} GROUP BY sk_id_bureau"""

CREDITS_WITH_BALANCE = f"""
SELECT sk_id_curr, sk_id_bureau, {number("amt_credit_sum")} AS amt_credit_sum, days_credit,
    bureau_balance_min_month, bureau_balance_c_status_ratio
FROM bureau LEFT JOIN ({BALANCE_PER_CREDIT}) USING (sk_id_bureau) WHERE {_IS_APPLICANT}"""

BALANCE_PER_APPLICANT = f"""
SELECT sk_id_curr, avg(bureau_balance_min_month) AS bureau_balance_min_month,
    avg(bureau_balance_c_status_ratio) AS bureau_balance_c_status_ratio
FROM ({CREDITS_WITH_BALANCE}) GROUP BY sk_id_curr"""

PREVIOUS_APPLICATION_FEATURES = f"""
SELECT sk_id_curr, count(sk_id_prev) AS prev_app_count,
    avg({number("amt_application")}) AS prev_app_amt_mean,
    avg({number("rate_down_payment")}) AS prev_app_rate_down_payment_mean
FROM previous_application WHERE {_IS_APPLICANT} GROUP BY sk_id_curr"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, count(sk_id_prev) AS install_count,
    avg({number("amt_payment")}) AS install_amt_mean,
    avg(days_late) AS install_past_due_mean,
    avg(days_late) FILTER (WHERE recency <= 3) AS install_past_due_last3
FROM (
    SELECT *, {_DAYS_LATE} AS days_late,
        row_number() OVER (PARTITION BY sk_id_curr ORDER BY row_no DESC) AS recency
    FROM installments_payments WHERE {_IS_APPLICANT})
GROUP BY sk_id_curr"""

RECENT_PAYMENT_LATENESS = f"""
SELECT sk_id_curr, count(*)::INT AS n_recent, count(days_late)::INT AS n_paid,
    max(days_instalment) AS last_due_day, avg(days_late) AS past_due_recent_mean
FROM (
    SELECT *, {_DAYS_LATE} AS days_late FROM installments_payments
    WHERE {_IS_APPLICANT} AND {number("days_instalment")} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY days_instalment DESC, row_no DESC) <= 3)
GROUP BY sk_id_curr"""

POS_CASH_FEATURES = f"""
SELECT sk_id_curr, count(sk_id_prev) AS pos_count,
    avg(CASE WHEN sk_dpd > 0 THEN 1 ELSE 0 END) AS pos_overdue_rate,
    avg({number("cnt_instalment")}) AS pos_instalment_mean
FROM pos_cash_balance WHERE {_IS_APPLICANT} GROUP BY sk_id_curr"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr, count(sk_id_prev) AS cc_count,
    avg({number("amt_balance")} / nullif({number("amt_credit_limit_actual")} + 1, 0))
        AS cc_utilization_mean,
    avg({number("amt_payment_total_current")}) AS cc_payment_mean
FROM credit_card_balance WHERE {_IS_APPLICANT} GROUP BY sk_id_curr"""

DERIVED_AND_HISTORY_FEATURES = f"""
SELECT * FROM ({APPLICATION_DERIVED_FEATURES})
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({BALANCE_PER_APPLICANT}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({POS_CASH_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({CREDIT_CARD_FEATURES}) USING (sk_id_curr)"""

_DERIVED = """credit_annuity_ratio, credit_goods_price_ratio, income_per_person,
    ext_source_interaction, credit_ext_source_2, age_int, ext_source_1_2,
    credit_income_interaction"""

APPLICANT_FEATURE_TABLE = f"""
SELECT source, sk_id_curr, target,
    [{", ".join(map(number, NUMERIC_FEATURES))}] AS numeric_features,
    [{", ".join(STRING_FEATURES)}] AS string_features,
    [{_DERIVED}] AS derived_features,
    added.* EXCLUDE (source, sk_id_curr, {_DERIVED})
FROM {APPLICATIONS} JOIN ({DERIVED_AND_HISTORY_FEATURES}) AS added USING (source, sk_id_curr)"""

FEATURE_TABLE_SHAPES = " UNION ALL ".join(f"""
    SELECT '{source}' AS table_name, count(*) AS n_rows,
        (SELECT count(*)::INT + 8 + 18 FROM (DESCRIBE application_{source})) AS n_columns
    FROM application_{source}""" for source in ("train", "test"))


def _filter_counts_sql(table: str) -> str:
    keyed_by_credit = table == "bureau_balance"
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_kept,
        (SELECT count(*) FROM {table}) - count(*) AS n_dropped,
        count(DISTINCT {"sk_id_bureau" if keyed_by_credit else "sk_id_curr"}) AS n_keys_kept
    FROM {table} WHERE {_IS_APPLICANT_CREDIT if keyed_by_credit else _IS_APPLICANT}"""


def _coverage_sql(source: str, table: str) -> str:
    from_clause = (
        "bureau JOIN bureau_balance USING (sk_id_bureau)"
        if table == "bureau_balance"
        else table
    )
    return f"""
    SELECT '{source}' AS source, '{table}' AS table_name,
        count(*) FILTER (WHERE covered) AS n_covered,
        count(*) FILTER (WHERE NOT covered) AS n_uncovered,
        avg(target) FILTER (WHERE covered) AS default_rate_covered,
        avg(target) FILTER (WHERE NOT covered) AS default_rate_uncovered
    FROM (
        SELECT target, sk_id_curr IN (SELECT sk_id_curr FROM {from_clause}) AS covered
        FROM {APPLICATIONS} WHERE source = '{source}')"""


APPLICANT_HISTORY_FILTER = " UNION ALL ".join(
    _filter_counts_sql(spec.name) for spec in HISTORY_TABLES
)

HISTORY_COVERAGE = " UNION ALL ".join(
    _coverage_sql(source, spec.name)
    for source in ("train", "test")
    for spec in HISTORY_TABLES
)

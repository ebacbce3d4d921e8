"""Build the applicant feature table and match history records to applicants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.columns import (
    APPLICANT_ID,
    BUREAU_CREDIT_ID,
    LABELLED_SOURCE,
    SOURCE,
    TARGET,
    UNLABELLED_SOURCE,
)
from riskloom.functions.missing import nan_to_null
from riskloom.functions.sql_text import array_of, quoted
from riskloom.operators.frames import (
    replace_columns,
    select_columns,
    union_all,
    union_with_source,
)
from riskloom.operators.history import HISTORY_FEATURES, build_history_features
from riskloom.operators.lookup import LookupTable, join_lookup
from riskloom.sources import schemas
from riskloom.workspace import materialize, materialize_as_parquet

# Add 1 to denominators so that the ratio is still defined for an amount of 0.
_INCOME_PER_PERSON = "try_divide(amt_income_total, cnt_fam_members + 1)"
DERIVED_FEATURES = {
    "credit_annuity_ratio": "try_divide(amt_credit, amt_annuity + 1)",
    "credit_goods_price_ratio": "try_divide(amt_credit, amt_goods_price + 1)",
    "income_per_person": _INCOME_PER_PERSON,
    "ext_source_interaction": "ext_source_2 * ext_source_3",
    "credit_ext_source_2": "amt_credit * ext_source_2",
    "age_int": "bigint(days_birth / -365)",
    "ext_source_1_2": "ext_source_1 * ext_source_2",
    "credit_income_interaction": f"amt_credit * {_INCOME_PER_PERSON}",
}


def applications_by_source(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the labelled and unlabelled applications, keyed by 'train' and 'test'."""
    return {
        LABELLED_SOURCE: tables[schemas.LABELLED_APPLICATIONS.name],
        UNLABELLED_SOURCE: tables[schemas.UNLABELLED_APPLICATIONS.name],
    }


def distinct_applicant_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct applicant IDs across both application tables."""
    applications = applications_by_source(tables).values()
    return union_all(df.select(APPLICANT_ID) for df in applications).distinct()


def require_unique_applicants(applications: DataFrame) -> None:
    """Raise ValueError on null or duplicate IDs, since training identifies rows by ID."""
    counts = applications.groupBy(APPLICANT_ID).count()
    if invalid := counts.filter(f"count > 1 OR {APPLICANT_ID} IS NULL").first():
        raise ValueError(
            f"{APPLICANT_ID} must be unique, but {invalid[1]} rows have {invalid[0]}"
        )


def filter_to_applicants(
    rollup: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter a DataFrame with one row per person to those who have an application."""
    return rollup.join(distinct_applicant_keys(tables), APPLICANT_ID, "left_semi")


def with_derived_features(applications: DataFrame) -> DataFrame:
    """Convert NaN to null and add ``DERIVED_FEATURES``. A null input or zero divisor gives null."""
    derived = [f"{formula} AS {name}" for name, formula in DERIVED_FEATURES.items()]
    return nan_to_null(applications).selectExpr("*", *derived)


def applicant_features(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Add the derived features and the per-applicant ``history`` features to every application.

    Applicants without history get nulls, even for counts. ``applications`` may be a streaming
    DataFrame.
    """
    return with_derived_features(applications).join(history, APPLICANT_ID, "left")


def feature_table_columns(applications: DataFrame) -> list[str]:
    """Return the output columns of :func:`applicant_features` for these applications."""
    return [*applications.columns, *DERIVED_FEATURES, *HISTORY_FEATURES]


def feature_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build :func:`applicant_features` for each source. History is aggregated once for both."""
    sources = align_application_schemas(tables)
    history = materialize_as_parquet(
        build_history_features(tables, distinct_applicant_keys(tables)), "history"
    )
    return {source: applicant_features(df, history) for source, df in sources.items()}


def align_application_schemas(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Align both application tables to the labelled table's feature columns and column order.

    A column that is a string in either table is cast to string in both: type inference is
    unreliable for a CSV column that is empty or whose few values happen to be numeric.
    """
    sources = applications_by_source(tables)
    types = {source: dict(df.dtypes) for source, df in sources.items()}
    names = list(types[LABELLED_SOURCE])
    missing = [
        name
        for name in names
        if name != TARGET and name not in types[UNLABELLED_SOURCE]
    ]
    if missing:
        raise ValueError(
            f"The unlabelled applications lack columns: {', '.join(missing)}"
        )
    conflicts = [
        name for name in (SOURCE, *DERIVED_FEATURES, *HISTORY_FEATURES) if name in names
    ]
    if conflicts:
        raise ValueError(
            f"Application columns use reserved names: {', '.join(conflicts)}"
        )
    string_cols = {
        name
        for name in names
        if any(dtypes.get(name) == "string" for dtypes in types.values())
    }

    def align_schema(source: str) -> DataFrame:
        columns = [
            name for name in names if name != TARGET or source == LABELLED_SOURCE
        ]
        df = select_columns(sources[source], columns)
        to_cast = [
            name
            for name in columns
            if name in string_cols and types[source][name] != "string"
        ]
        return replace_columns(
            df, {name: f"string({quoted(name)})" for name in to_cast}
        )

    return {source: align_schema(source) for source in sources}


def get_history_join_key(table_name: str) -> str:
    """Return the key that joins a history table to its parent table."""
    return (
        BUREAU_CREDIT_ID if table_name == schemas.BUREAU_BALANCE.name else APPLICANT_ID
    )


def applicant_history(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Filter the six history tables to rows that belong to applicants, preserving their schemas."""
    applicants = LookupTable(distinct_applicant_keys(tables), [APPLICANT_ID])
    credit_ids = applicants.join(tables[schemas.BUREAU.name], "left_semi").select(
        BUREAU_CREDIT_ID
    )
    lookups = {
        APPLICANT_ID: applicants,
        BUREAU_CREDIT_ID: LookupTable(credit_ids.distinct(), [BUREAU_CREDIT_ID]),
    }

    def filter_table(name: str) -> DataFrame:
        matched_df = lookups[get_history_join_key(name)].join(tables[name], "left_semi")
        return select_columns(matched_df, tables[name].columns)

    return {spec.name: filter_table(spec.name) for spec in schemas.HISTORY_TABLES}


def compute_history_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count applicants with and without history, with their default rates, per source and table.

    Applicants are pre-aggregated by a bitmask of the history tables they appear in, which has at
    most 64 distinct values.
    """
    names = [spec.name for spec in schemas.HISTORY_TABLES]
    history_tables = {name: tables[name] for name in names}
    history_tables[schemas.BUREAU_BALANCE.name] = join_lookup(
        tables[schemas.BUREAU.name],
        tables[schemas.BUREAU_BALANCE.name].select(BUREAU_CREDIT_ID).distinct(),
        [BUREAU_CREDIT_ID],
        "left_semi",
    )
    table_flags = union_all(
        history_tables[name].selectExpr(APPLICANT_ID, f"{1 << bit} AS mark")
        for bit, name in enumerate(names)
    )
    coverage_masks = table_flags.groupBy(APPLICANT_ID).agg(
        expr("bit_or(mark) AS marks")
    )
    labelled, unlabelled = applications_by_source(tables).values()
    applications = union_with_source(
        {
            LABELLED_SOURCE: labelled.select(APPLICANT_ID, TARGET),
            UNLABELLED_SOURCE: unlabelled.select(APPLICANT_ID),
        },
        SOURCE,
    )
    counts_by_mask = materialize(
        applications.join(coverage_masks, APPLICANT_ID, "left")
        .groupBy(SOURCE, expr("coalesce(marks, 0) AS marks"))
        .agg(expr("count(*) AS n"), expr(f"sum({TARGET}) AS defaults"))
    )
    report_sql = f"inline({array_of(_coverage_struct_sql(name, bit) for bit, name in enumerate(names))})"
    return union_with_source(
        {
            source: counts_by_mask.filter(f"{SOURCE} = '{source}'").selectExpr(
                report_sql
            )
            for source in (LABELLED_SOURCE, UNLABELLED_SOURCE)
        },
        SOURCE,
    )


def _coverage_struct_sql(table_name: str, bit: int) -> str:
    def sum_sql(column: str, covered: int) -> str:
        return f"sum({column}) FILTER (WHERE getbit(marks, {bit}) = {covered})"

    return f"""struct(
        '{table_name}' AS table_name,
        coalesce({sum_sql("n", 1)}, 0) AS n_covered,
        coalesce({sum_sql("n", 0)}, 0) AS n_uncovered,
        {sum_sql("defaults", 1)} / {sum_sql("n", 1)} AS default_rate_covered,
        {sum_sql("defaults", 0)} / {sum_sql("n", 0)} AS default_rate_uncovered)"""

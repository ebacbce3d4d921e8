"""DuckDB reference queries for the preparation jobs, over views named after the input tables."""

from collections.abc import Sequence

from riskloom.operators.applicants import DERIVED_FEATURES
from riskloom.operators.history import HISTORY_FEATURES
from riskloom.plans.features_sql import (
    APPLICATIONS,
    DERIVED_AND_HISTORY_FEATURES,
    STRING_FEATURES,
    number,
)
from riskloom.sources.schemas import APPLICATION_FEATURE_TYPES


def _fit_ctes_sql(table: str, features: Sequence[str]) -> str:
    """Build CTEs that unpivot ``table`` and fit preprocessing values per source and feature."""
    numeric_exprs = (
        "NULL" if name in STRING_FEATURES else number(name) for name in features
    )
    string_exprs = (name if name in STRING_FEATURES else "NULL" for name in features)
    return f"""
WITH cells AS (
    SELECT *, feature IN {tuple(STRING_FEATURES)} AS is_text FROM (
        SELECT source, sk_id_curr, target, unnest({list(features)}) AS feature,
            unnest(range({len(features)}))::INT AS position,
            unnest([{", ".join(numeric_exprs)}]) AS number, unnest([{", ".join(string_exprs)}]) AS text
        FROM {table})),
codes AS (
    SELECT source, feature, text, count(*) AS n,
        (row_number() OVER (PARTITION BY source, feature ORDER BY text) - 1)::INT AS code
    FROM cells WHERE text IS NOT NULL GROUP BY source, feature, text),
fits AS (
    SELECT * FROM (
        SELECT source, feature, median(number) AS median_value, avg(number) AS mean,
            if(min(number) = max(number), 1, stddev_pop(number)) AS scale
        FROM cells GROUP BY source, feature)
    LEFT JOIN (
        SELECT source, feature, count(*) AS n_codes,
            first(text ORDER BY n DESC, text) AS mode_value,
            first(code ORDER BY n DESC, text) AS mode_code
        FROM codes GROUP BY source, feature) USING (source, feature)),
prepared AS (
    SELECT *, coalesce(number, median_value, code, mode_code) AS value
    FROM cells JOIN fits USING (source, feature) LEFT JOIN codes USING (source, feature, text))"""


def _pivot_string_features_sql(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (WHERE feature = '{name}') AS {name}"
        for name in STRING_FEATURES
    )


_APPLICATION_FITS = _fit_ctes_sql(APPLICATIONS, list(APPLICATION_FEATURE_TYPES))
_FEATURE_TABLE_FITS = _fit_ctes_sql(
    f"{APPLICATIONS} JOIN ({DERIVED_AND_HISTORY_FEATURES}) USING (source, sk_id_curr)",
    [*APPLICATION_FEATURE_TYPES, *DERIVED_FEATURES, *HISTORY_FEATURES],
)
_TRAIN_FITS = "(SELECT * EXCLUDE (source) FROM fits WHERE source = 'train')"
_TRAIN_CODES = "(SELECT * EXCLUDE (source) FROM codes WHERE source = 'train')"

FEATURE_FILL_VALUES = f"""{_APPLICATION_FITS}
SELECT source, feature, position, if(is_text, 'categorical', 'numeric') AS role,
    count(*) - count(number) - count(text) AS n_missing, median_value, mode_value
FROM prepared GROUP BY ALL"""

MEDIAN_IMPUTATION = f"""{_APPLICATION_FITS}
SELECT source, sk_id_curr, list(value ORDER BY position) AS features
FROM prepared WHERE NOT is_text GROUP BY ALL"""

MODE_IMPUTATION = f"""{_APPLICATION_FITS}
SELECT source, sk_id_curr, {_pivot_string_features_sql("coalesce(text, mode_value)")}
FROM prepared GROUP BY ALL"""

LABEL_ENCODING = f"""{_APPLICATION_FITS}
SELECT source, sk_id_curr, {_pivot_string_features_sql("value::INT")}
FROM prepared WHERE is_text GROUP BY ALL"""

CATEGORY_CODE_MISMATCHES = f"""{_APPLICATION_FITS}
SELECT feature, text AS category, train.code AS train_code, test.code AS test_code,
    coalesce(train.n, 0) AS n_train, test.n AS n_test
FROM codes AS test LEFT JOIN {_TRAIN_CODES} AS train USING (feature, text)
WHERE test.source = 'test' AND train.code IS DISTINCT FROM test.code"""

PREPARE_WITH_TRAINING_FIT = f"""{_APPLICATION_FITS}
SELECT sk_id_curr, list(CASE
    WHEN median_value IS NOT NULL THEN coalesce(number, median_value)
    WHEN text IS NULL THEN mode_code ELSE coalesce(code, n_codes) END ORDER BY position) AS features
FROM cells LEFT JOIN {_TRAIN_FITS} USING (feature) LEFT JOIN {_TRAIN_CODES} USING (feature, text)
WHERE source = 'test' GROUP BY sk_id_curr"""

Z_SCORES = f"""{_APPLICATION_FITS}
SELECT source, sk_id_curr, feature, position, (number - mean) / scale AS z
FROM cells LEFT JOIN {_TRAIN_FITS} USING (feature) WHERE NOT is_text"""

STANDARDIZE_FEATURES = f"""
SELECT source, sk_id_curr, list(z ORDER BY position) AS features FROM ({Z_SCORES}) GROUP BY ALL"""

PREPARED_FEATURE_TABLE = f"""{_FEATURE_TABLE_FITS}
SELECT source, sk_id_curr, target, list(value ORDER BY position) AS features
FROM prepared GROUP BY ALL"""

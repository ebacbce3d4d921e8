"""Tests for feature preprocessing, including imputation and categorical encoding."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import encoding
from riskloom.operators.frames import infer_feature_types, unpivot_features
from riskloom.operators.imputation import approximate_medians
from riskloom.operators.preparation import Preprocessor
from riskloom.plans.preparation import approx_feature_medians
from tests.comparison import assert_same_rows

SCHEMA = (
    "sk_id_curr long, `n.1` long, `word x` string, no_number double, no_word string"
)
FITTED_ROWS = [
    (1, 1, "b", None, None),
    (2, 2, "a", float("nan"), None),
    (3, 3, "c", None, None),
    (4, 10, None, None, None),
    (5, None, None, None, None),
]


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["by expression", "by join"])
def test_saved_preprocessor_transforms_new_data(
    spark, frame, tmp_path, monkeypatch, inline_limit
):
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", inline_limit)
    Preprocessor.fit(frame(SCHEMA, FITTED_ROWS)).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    new_df = frame(
        SCHEMA,
        [(7, None, None, 1.0, "z"), (8, -1, "c", None, None), (9, 0, "B", 2, "")],
    )
    preprocessed_df = preprocessor.apply(new_df)
    with pytest.raises(ValueError, match="lack fitted features: word x"):
        preprocessor.apply(new_df.drop("word x"))
    assert preprocessor.usable_features == ["n.1", "word x"]
    assert preprocessed_df.columns == new_df.columns
    assert_same_rows(
        preprocessed_df,
        [(7, 2.5, 0, None, None), (8, -1, 2, None, None), (9, 0, 3, None, None)],
    )


@pytest.mark.parametrize(
    "column, expected", [("n.1", [1, 2, 3, 10, 2.5]), ("word x", [1, 0, 2, 0, 0])]
)
def test_handles_numeric_only_or_categorical_only_features(frame, column, expected):
    df = frame(SCHEMA, FITTED_ROWS).select("sk_id_curr", f"`{column}`")
    assert_same_rows(Preprocessor.fit(df).apply(df), enumerate(expected, 1))


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(TypeError, match="signed_on is date"):
        infer_feature_types(spark.sql("SELECT current_date() AS signed_on"))


def test_approximate_medians_are_within_rank_error_bound(spark, awkward_dir):
    report = approx_feature_medians(spark, awkward_dir).toPandas()
    assert len(report) == 2 * 81
    for source, group in report.groupby("source"):
        applications = pd.read_parquet(f"{awkward_dir}/application_{source}.parquet")
        for row in group.itertuples():
            values = applications[row.feature].dropna()
            assert (row.n_values, row.n_missing) == (
                len(values),
                len(applications) - len(values),
            )
            assert np.isnan(row.approx_median) == values.empty
            max_tail_count = max(
                (values < row.approx_median).sum(), (values > row.approx_median).sum()
            )
            assert max_tail_count <= 0.501 * len(values) + 1


def test_tightly_clustered_values_fall_back_to_exact_median(spark):
    clustered_df = spark.range(1001).selectExpr("1e12 + id AS x")
    assert_same_rows(
        approximate_medians(clustered_df, ["x"]).drop("approx_median"), [("x", 1001, 0)]
    )
    assert approximate_medians(clustered_df, ["x"]).first().approx_median == 1e12 + 500


def test_unpivots_features_without_higher_order_functions(spark):
    df = spark.range(2).selectExpr(
        "id", "IF(id = 0, double('nan'), 2.5) a", "nullif(id, 1) b"
    )
    unpivoted_df = unpivot_features(df, ["a", "b"], keep=["id"])
    assert sorted(unpivoted_df.collect()) == [
        (0, 0, None),
        (0, 1, 0.0),
        (1, 0, 2.5),
        (1, 1, None),
    ]
    assert (
        "lambdafunction"
        not in unpivoted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert unpivot_features(df, []).collect() == []

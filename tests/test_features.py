"""Tests for derived features, history aggregations and feature job outputs."""

import pytest

from riskloom.operators import history
from riskloom.operators.applicants import (
    align_application_schemas,
    with_derived_features,
)
from riskloom.plans import features
from riskloom.sources import schemas
from tests.comparison import assert_same_rows

NAN = float("nan")
PAYMENT_SCHEMA = (
    "row_no long, sk_id_curr long, sk_id_prev long, days_instalment double,"
    " days_entry_payment double, amt_payment double"
)


def test_undefined_ratios_are_null_and_age_is_truncated(frame):
    df = frame(
        "amt_annuity double, days_birth long",
        [(99.0, -10949), (0.0, -10950), (None, 364), (NAN, 366), (-1.0, 0)],
    )
    constant_cols = [
        "amt_credit",
        "amt_goods_price",
        "amt_income_total",
        "cnt_fam_members",
    ]
    constant_cols += ["ext_source_1", "ext_source_2", "ext_source_3"]
    derived_df = with_derived_features(
        df.selectExpr("*", *(f"1000D AS {c}" for c in constant_cols))
    )
    assert_same_rows(
        derived_df.select("credit_annuity_ratio", "age_int"),
        [(10.0, 29), (1000.0, 30), (None, 0), (None, -1), (None, 0)],
    )


def test_last_three_payments_are_selected_before_skipping_nulls(frame):
    rows = [
        (1, 1, 5, -90.0, -81.0, 10.0),
        (2, 1, 5, -60.0, -65.0, NAN),
        (7, 1, None, -30.0, None, None),
        (9, 1, 5, -100.0, -96.0, 20.0),
        (3, 2, None, NAN, -1.0, None),
    ]
    assert_same_rows(
        history.INSTALLMENT_ROLLUP.features(frame(PAYMENT_SCHEMA, rows)),
        [(1, 3, 15.0, 13 / 3, 2.0), (2, 0, None, None, None)],
    )
    assert_same_rows(
        history.recent_lateness(frame(PAYMENT_SCHEMA, rows)), [(1, 3, 2, -30.0, 4.5)]
    )


def test_balances_are_averaged_over_credits_not_months(frame):
    monthly_rows = [
        (1, -3, "C"),
        (1, -2, None),
        (1, -1, "c"),
        (1, 0, "C"),
        (2, -9, "C"),
    ]
    balances_df = history.aggregate_credit_balances(
        frame(schemas.BUREAU_BALANCE.schema, monthly_rows)
    )
    bureau_df = frame(
        "sk_id_curr long, sk_id_bureau long", [(7, 1), (7, 2), (7, 3), (8, 3)]
    )
    assert_same_rows(
        history.aggregate_applicant_balances(bureau_df, balances_df),
        [(7, -6, 0.75), (8, None, None)],
    )


def test_null_days_past_due_are_not_overdue(frame):
    schema = "sk_id_curr long, sk_id_prev long, sk_dpd long, cnt_instalment double"
    pos_cash_df = frame(schema, [(1, 1, days, None) for days in (0, 5, None, -1)])
    assert_same_rows(
        history.POS_CASH_ROLLUP.features(pos_cash_df), [(1, 4, 0.25, None)]
    )


def test_aligns_application_schemas(frame):
    train_df = frame(
        "sk_id_curr long, target int, a string, b double", [(1, 0, "x", 1.0)]
    )
    test_df = frame("b double, extra int, a long, sk_id_curr long", [(2.0, 0, 5, 2)])
    tables = {"application_train": train_df, "application_test": test_df}
    assert_same_rows(align_application_schemas(tables)["test"], [(2, "5", 2.0)])
    with pytest.raises(ValueError, match="lack columns: b"):
        align_application_schemas(tables | {"application_test": test_df.drop("b")})


def test_writes_and_overwrites_feature_tables_and_shapes(
    spark, tiny_dir, small_dir, tmp_path
):
    for input_dir in (small_dir, tiny_dir):
        features.applicant_feature_table(spark, input_dir, tmp_path)
    expected_shapes = []
    for source in ("train", "test"):
        applications_df = spark.read.parquet(f"{tiny_dir}/application_{source}.parquet")
        output_df = spark.read.parquet(f"{tmp_path}/{source}")
        assert output_df.columns[:-26] == applications_df.columns
        expected_shapes.append(
            (source, applications_df.count(), len(output_df.columns))
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shapes"), expected_shapes)


def test_feature_table_shapes_does_not_scan_history_tables(spark, tiny_dir):
    input_files = features.feature_table_shapes(spark, tiny_dir).inputFiles()
    file_names = {path.rpartition("/")[2] for path in input_files}
    assert file_names == {"application_train.parquet", "application_test.parquet"}


def test_history_filter_preserves_schema_and_values(spark, awkward_dir, tmp_path):
    features.applicant_history_filter(spark, awkward_dir, tmp_path)
    for name in ("installments_payments", "bureau_balance"):
        input_df = spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.schema == input_df.schema
        assert output_df.exceptAll(input_df).isEmpty()


def test_payments_are_pruned_and_aggregated_before_shuffle(
    spark, tiny_dir, as_if_large, capsys
):
    features.installment_features(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "row_number(), 3, Partial" in plan
    assert "partial_sum" in plan
    assert "num_instalment" not in plan
    assert plan.count("Exchange hashpartitioning") == 3

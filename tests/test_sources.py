"""Tests for input discovery and CSV parsing. All file contents are synthetic."""

import csv
import io
import itertools
import random
import shutil

import pytest

from riskloom.functions.missing import nan_to_null
from riskloom.operators.profiling import profile_columns
from riskloom.plans import features, features_sql, intake
from riskloom.sources import schemas
from riskloom.sources.csv_files import (
    MAX_NARROW_TABLE_COLUMNS,
    read_csv_table,
    write_csv,
)
from riskloom.sources.csv_records import read_records_for_count, read_header
from riskloom.sources.dataset import load_table, load_tables
from tests.comparison import assert_matches_sql, assert_same_rows

BALANCE_HEADER = "SK_ID_BUREAU,MONTHS_BALANCE,STATUS"
PAYMENT_HEADER = "SK_ID_CURR,SK_ID_PREV,DAYS_INSTALMENT,DAYS_ENTRY_PAYMENT,AMT_PAYMENT"


@pytest.fixture
def read_balances(spark, tmp_path):
    def read(text):
        (tmp_path / "bureau_balance.csv").write_bytes(text.encode())
        return load_table(spark, tmp_path, schemas.BUREAU_BALANCE)

    return read


@pytest.mark.parametrize("job", [features.applicant_feature_table])
def test_missing_input_fails_before_writing(spark, tiny_dir, tmp_path, job):
    shutil.copytree(
        tiny_dir, tmp_path / "in", ignore=shutil.ignore_patterns("pos_*", "credit_*")
    )
    with pytest.raises(FileNotFoundError, match="POS_CASH_balance.csv"):
        job(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_resolves_columns_by_name_and_infers_extra_column_types(read_balances):
    df = read_balances(
        "\ufeffSTATUS,WHOLE,GAPPY,WORDS,A.B,SK_ID_BUREAU,MONTHS_BALANCE\r\n"
        "0,1,1,1,,7,-3.0\r\n"
        "\r\n"
        'N/A, 2 ,NA,XNA,"",8\r\n'
    )
    assert df.dtypes == [
        ("status", "string"),
        ("whole", "bigint"),
        ("gappy", "double"),
        ("words", "string"),
        ("a.b", "double"),
        ("sk_id_bureau", "bigint"),
        ("months_balance", "bigint"),
    ]
    expected = [("0", 1, 1.0, "1", None, 7, -3), (None, 2, None, "XNA", None, 8, None)]
    assert_same_rows(df, expected)


@pytest.mark.parametrize(
    "text, complaint",
    [
        (
            f"{BALANCE_HEADER}\n1,soon,C\n",
            "months_balance .* must be bigint, but holds: soon",
        ),
        (f"{BALANCE_HEADER}\n1,2,C,surplus\n", "Malformed record"),
        (f'{BALANCE_HEADER}\n1,2,"a\nb",surplus\n', "Malformed record"),
        (f'{BALANCE_HEADER}\n1,2,"C\n3,4,C\n', "is not closed"),
        (
            f'{BALANCE_HEADER}\n1,2,"5\n3,4,C\n5,6,"7\n',
            "Wrongly quoted record .* at line 4",
        ),
        ("SK_ID_BUREAU,STATUS\n1,C\n", "lacks required columns: months_balance"),
        ("", "has no header"),
    ],
)
def test_rejects_invalid_csv_files(read_balances, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_balances(text)


@pytest.mark.parametrize("padding", [0, MAX_NARROW_TABLE_COLUMNS])
def test_narrow_and_wide_tables_parse_identically(spark, tmp_path, padding):
    types = {"n": "bigint", "x": "double", "note": "string"}
    types |= {f"pad_{i}": "string" for i in range(padding)}
    spec = schemas.TableSpec("odd", "odd.csv", types, ())

    def read(file_name, *records):
        (tmp_path / file_name).write_text("\n".join([",".join(types), *records]))
        return read_csv_table(spark, str(tmp_path / file_name), spec).select(
            "n", "x", "note"
        )

    df = read("good.csv", "3.0, 1e3 , a", "3.0, 1e3 , a", "NA,NaN,null", ",,", "-7")
    expected = [(3, 1000.0, " a")] * 2 + [(None, None, None)] * 2 + [(-7, None, None)]
    assert_same_rows(df, expected)
    with pytest.raises(Exception, match="Column x .* must be double, but holds: 1e999"):
        read("huge.csv", "1,1e999,a").collect()
    with pytest.raises(Exception, match="Column n .* must be bigint, but holds: 3.5"):
        read("part.csv", "3.5,1,a").collect()


def test_narrow_table_codegen_stays_within_jit_limit(spark, tmp_path):
    types = {f"n_{i}": "bigint" for i in range(MAX_NARROW_TABLE_COLUMNS)}
    (tmp_path / "n.csv").write_text(",".join(types))
    df = read_csv_table(
        spark, f"{tmp_path}/n.csv", schemas.TableSpec("n", "n.csv", types, ())
    )
    query_execution = df._jdf.queryExecution()
    codegen_stages = query_execution.debug().codegenToSeq()
    assert "lambdafunction" not in query_execution.executedPlan().toString()
    assert (
        codegen_stages.size() == 1
        and codegen_stages.head()._3().maxMethodCodeSize() < 8000
    )


@pytest.mark.parametrize(
    "line_breaks", [[], ["a\nb", "a\r\nb", "a\rb", "\n", "\r", 'a"\n"b\n']]
)
def test_csv_round_trip_preserves_strings(spark, frame, tmp_path, line_breaks):
    strings = [" a ", " ", "a,b", '"', '""', '"a"', "\\", '\\"', "#a", "\t"]
    strings += ["\u00e9\U0001f600", "x" * 50_000, None]
    rows = [(n, 2**63 - 1, text) for n, text in enumerate(strings + line_breaks)]
    write_csv(
        frame(schemas.BUREAU_BALANCE.schema, rows), f"{tmp_path}/bureau_balance.csv"
    )
    assert_same_rows(load_table(spark, tmp_path, schemas.BUREAU_BALANCE), rows)


@pytest.mark.parametrize("status", ["C", '"a\nb"'])
def test_renames_unnamed_and_duplicate_columns(read_balances, status):
    df = read_balances(f",{BALANCE_HEADER},Status\n0,1,2,{status},later\n")
    assert df.columns == [
        "column_0",
        "sk_id_bureau",
        "months_balance",
        "status",
        "status_4",
    ]
    assert_same_rows(df, [(0, 1, 2, status.strip('"'), "later")])


def test_parses_crlf_line_endings_with_quoted_newlines(read_balances):
    df = read_balances(f'\ufeff{BALANCE_HEADER}\r\n1,2,"a\nb"\r\n\r\n3,4,C\r\n')
    assert_same_rows(df, [(1, 2, "a\nb"), (3, 4, "C")])


@pytest.mark.parametrize("status", ["C", '"a\n5"" b"'])
def test_quote_inside_field_is_literal(spark, read_balances, tmp_path, status):
    df = read_balances(
        f'{BALANCE_HEADER},NOTE\n1,2,5" disk\n3,4,{status},\n5,6,7",8"\n'
    )
    unquoted = status.strip('"').replace('""', '"')
    assert_same_rows(
        df, [(1, 2, '5" disk', None), (3, 4, unquoted, None), (5, 6, '7"', '8"')]
    )
    assert ("tables", "bureau_balance", 3) in intake.dataset_report(
        spark, tmp_path
    ).collect()


def test_multiline_field_can_span_input_splits(spark, read_balances):
    text = "\n".join(['a,"b', '"', "", 'c",'] * 2501)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_balances(
            f'{BALANCE_HEADER}\n1,2,3"\n4,5,"{text.replace('"', '""')}"\n6,7,8"'
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(df, [(1, 2, '3"'), (4, 5, text), (6, 7, '8"')])


def test_record_count_matches_stdlib_csv_on_random_input(spark, tmp_path):
    text = "A,B\n" + "".join(random.Random(4).choices('a,""\n', k=20_000))
    (tmp_path / "noise.csv").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        record_count = read_records_for_count(spark, f"{tmp_path}/noise.csv").count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert record_count == sum(map(bool, csv.reader(io.StringIO(text)))) - 1


def test_counts_records_not_lines(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('ID,"NOTE, FREE"\n1,a\n2,"b\nc"\n\n3,d\n4,e\n')
    assert read_header(spark, str(path)) == ["ID", "NOTE, FREE"]
    assert read_records_for_count(spark, str(path)).count() == 4


@pytest.mark.parametrize("note", ["one line", 'three\n\n""lines""'])
def test_preserves_row_order_across_part_files_and_splits(spark, tmp_path, note):
    table_dir = tmp_path / "installments_payments.csv"
    table_dir.mkdir()
    for file_name, ids in {
        "a.csv": range(50),
        "b.csv": range(50, 900),
        "c.csv": [900],
    }.items():
        records = [f'1,{n},0,0,0,"{note if n % 5 else "short"}"' for n in ids]
        (table_dir / file_name).write_text(
            "\n".join([f"{PAYMENT_HEADER},NOTE", *records])
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        payments_df = load_table(spark, tmp_path, schemas.INSTALLMENTS)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = payments_df.orderBy("row_no").collect()
    assert [row.sk_id_prev for row in rows] == list(range(901))
    assert {row.note for row in rows} == {"short", note.replace('""', '"')}


@pytest.mark.parametrize("status", ["C", '"a\nb"'])
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, status):
    table_dir = tmp_path / "bureau_balance.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(f"{BALANCE_HEADER}\n1,2,{status}\n")
    (table_dir / "b.csv").write_text("MONTHS_BALANCE,SK_ID_BUREAU,STATUS\n2,1,C\n")
    with pytest.raises(Exception, match="header"):
        load_table(spark, tmp_path, schemas.BUREAU_BALANCE)


def test_csv_loader_does_not_fall_back_to_parquet(spark, tiny_dir):
    with pytest.raises(FileNotFoundError, match="has no application_train.csv"):
        intake.load_csv_dataset(spark, tiny_dir)


def test_csv_and_parquet_inputs_produce_same_features(spark, tiny_dir, tmp_path):
    for spec in schemas.REQUIRED_INPUTS:
        df = nan_to_null(load_table(spark, tiny_dir, spec)).coalesce(1)
        if spec is schemas.INSTALLMENTS:
            df = df.sortWithinPartitions("row_no").drop("row_no")
        write_csv(df.toDF(*map(str.upper, df.columns)), f"{tmp_path}/{spec.csv_name}")
    csv_features_df = features.applicant_feature_table(spark, tmp_path)
    assert_matches_sql(csv_features_df, tiny_dir, features_sql.APPLICANT_FEATURE_TABLE)

    intake.load_csv_dataset(spark, tmp_path, tmp_path / "typed")
    ingested_features_df = features.installment_features(spark, tmp_path / "typed")
    assert_matches_sql(
        ingested_features_df, tiny_dir, features_sql.INSTALLMENT_FEATURES
    )


@pytest.fixture
def csv_folder(tmp_path):
    """Create a directory with a header-only CSV file for each of the eight required inputs."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for spec in schemas.REQUIRED_INPUTS:
        columns = [name for name in spec.required if name != "row_no"]
        (input_dir / spec.csv_name).write_text(",".join(columns).upper() + "\n")
    return input_dir


def test_csv_loader_does_not_rescan_output(spark, csv_folder):
    (csv_folder / "bureau_balance.csv").write_text(f"{BALANCE_HEADER}\n1,2,C\n")
    assert intake.load_csv_dataset(spark, csv_folder).inputFiles() == []


@pytest.mark.parametrize("status", ["a\U0001f600b", '"a\nb"'])
def test_load_profile_handles_nulls_duplicates_and_empty_tables(
    spark, csv_folder, tmp_path, status
):
    records = [f"1,-2,{status},", f"1,-2,{status},", ",NaN,NA,", "7", '9,5,XNA,""']
    text = "\n".join([f"{BALANCE_HEADER},A.B", *records])
    (csv_folder / "bureau_balance.csv").write_bytes(text.encode())
    (csv_folder / "installments_payments.csv").write_text(f'{PAYMENT_HEADER},"A\tB"\n')
    profile_df = intake.load_csv_dataset(spark, csv_folder, tmp_path / "out")
    assert_same_rows(
        profile_df.filter("table_name = 'bureau_balance'").drop("table_name"),
        [
            ("sk_id_bureau", 5, 1, 1.0, 9.0, None),
            ("months_balance", 5, 2, -2.0, 5.0, None),
            ("status", 5, 2, None, None, 9),
            ("a.b", 5, 5, None, None, None),
        ],
    )
    empty_table_stats = profile_df.filter("table_name != 'bureau_balance'").collect()
    assert {row[2:] for row in empty_table_stats} == {(0, 0, None, None, None)}
    assert_same_rows(
        profile_columns(load_tables(spark, tmp_path / "out")), profile_df.collect()
    )


def test_dataset_report_counts_missing_tables_as_empty(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text(f"{BALANCE_HEADER}\n1,2,C\n1,2,C\n")
    report = {
        row.item: row.value for row in intake.dataset_report(spark, tmp_path).collect()
    }
    assert len(report) == 13
    assert {item: n for item, n in report.items() if n} == {
        "bureau_balance": 2,
        "selected_features": 100,
    }


@pytest.mark.parametrize("alphabet", ['a," \\', 'a," \r\n'])
def test_csv_round_trip_preserves_all_short_strings(spark, frame, tmp_path, alphabet):
    strings = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(text, n, n, text) for n, text in enumerate(strings)]
    df = frame(f"note string, {schemas.BUREAU_BALANCE.schema}", rows)
    write_csv(df, f"{tmp_path}/bureau_balance.csv")
    assert_same_rows(load_table(spark, tmp_path, schemas.BUREAU_BALANCE), rows)

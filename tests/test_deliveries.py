"""Tests for CSV ingestion validation. All lines are synthetic; most are deliberately corrupted."""

import itertools

import pandas as pd

from riskloom.functions import csv_text
from riskloom.plans import intake
from tests.awkward_data import EDGE_CASE_FILES
from tests.comparison import assert_same_rows


def reference_split_line(line):
    """Parse a CSV line into fields character by character, returning None for invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields


def test_splitting_short_lines_matches_reference_parser(frame):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a," ', repeat=n)
    ]
    fields_expr = f"transform({csv_text.split_raw_fields('line')}, f -> {csv_text.unquote_field('f')})"
    parsed_df = frame("line string", [(line,) for line in lines]).selectExpr(
        "line", fields_expr
    )
    assert dict(parsed_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_parses_only_valid_numbers_and_integers(frame):
    expected = [
        (" +007 ", 7.0, 7),
        ("-9223372036854775808", -(2.0**63), -(2**63)),
        ("9223372036854775808", 2.0**63, None),
        ("1.", 1.0, None),
        (".5E+1", 5.0, None),
        ("1e-999", 0.0, None),
    ]
    invalid_numbers = [
        "1e999",
        "9" * 400,
        ".",
        "-",
        "1d",
        "0x1",
        "inf",
        "1 0",
        "1\t",
        "1\n",
        "١",
    ]
    expected += [(text, None, None) for text in invalid_numbers]
    df = frame("text string", [row[:1] for row in expected])
    parsed_df = df.selectExpr(
        "text", csv_text.as_number("text"), csv_text.as_integer("text")
    )
    assert_same_rows(parsed_df, expected)


def test_accepts_or_quarantines_lines_by_first_matching_rule(
    spark, awkward_dir, tmp_path
):
    validated_df = intake.csv_application_intake(spark, awkward_dir, tmp_path)
    file_filter = "delivery_id == 901 and file_name == 'application_train.csv'"
    assert [
        row.verdict
        for row in validated_df.where(file_filter).orderBy("line_no").collect()
    ] == [
        *("ok", "repeated_id", "bad_target", "ok", "bad_target"),
        *("bad_number", "bad_number", "bad_number", "ok", "missing_required"),
        *("malformed", "malformed", "malformed", "ok", "bad_number"),
    ]
    accepted, quarantine = (
        pd.read_parquet(tmp_path / name) for name in ("accepted", "quarantine")
    )
    assert len(accepted) + len(quarantine) == validated_df.count()
    assert sorted(accepted.query(file_filter).sk_id_curr) == [1, 2, 6, 9]
    for line in quarantine.query(file_filter).itertuples():
        assert (
            line.line_text
            == EDGE_CASE_FILES[901, "application_train.csv"][line.line_no - 1]
        )

"""Infer whether a string column is integer, numeric or categorical from all of its values."""

from __future__ import annotations

from riskloom.functions.csv_text import as_integer, as_number

INTEGER, NUMBER, TEXT = range(3)


def infer_value_kind(value: str) -> str:
    """Return SQL for the narrowest kind that fits ``value``; a column's kind is the maximum."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL"
        f" WHEN {as_integer(value)} IS NOT NULL THEN {INTEGER}"
        f" WHEN {as_number(value)} IS NOT NULL THEN {NUMBER} ELSE {TEXT} END"
    )


def infer_column_type(kind: str, n_non_null: str, n_records: str) -> str:
    """Return SQL for a column's type name. Integer columns with nulls are widened to double."""
    return (
        f"CASE WHEN {n_records} = 0 OR {kind} = {TEXT} THEN 'string'"
        f" WHEN {n_non_null} = {n_records} AND {kind} = {INTEGER} THEN 'bigint' ELSE 'double' END"
    )

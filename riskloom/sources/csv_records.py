"""Parse CSV files into records of string fields in parallel, including multiline records.

Spark's ``multiLine`` option reads each file in a single task. To avoid that, files are read line by
line, and multiline records are reassembled only if some line has an unclosed quote.

A quote opens a quoted field only at the start of a field. Elsewhere, as in 5" disk, it is literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv, struct

from riskloom.functions import csv_text
from riskloom.functions.sql_text import quoted, string_literal
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import with_running_totals
from riskloom.workspace import materialize_as_parquet

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The low bits of monotonically_increasing_id() hold the row index within a partition.
ROW_INDEX_BITS = 33
# A record's file path, its file split offset, and an index that increases within the split.
LOCATION_COLUMNS = {
    "_file": "_metadata.file_path",
    "_offset": "_metadata.file_block_start",
    "_place": f"monotonically_increasing_id() % {2**ROW_INDEX_BITS}",
}

_CORRUPT_RECORD = "_uneven_record"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_LENIENT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+'
_STRICT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names from the header, including empty and duplicate names."""
    first_line = spark.read.options(**DIALECT).csv(path).first()
    return [name or "" for name in first_line or ()]


def column_names(header: Sequence[str]) -> list[str]:
    """Lowercase the header names, adding a position suffix to empty or duplicate names."""
    names = []
    for position, name in enumerate(map(str.lower, header)):
        names.append(
            name if name and name not in names else f"{name or 'column'}_{position}"
        )
    return names


def read_records_for_count(spark: SparkSession, path: str) -> DataFrame:
    """Return a DataFrame for counting: blank lines are skipped and multiline records count once."""
    if _has_unclosed_quotes(spark, path):
        record_starts = _read_numbered_lines(spark, path).filter(
            "NOT continues AND running_line > 1"
        )
        return record_starts.filter(
            f"trim({csv_text.clean_line('value', 'false')}) != ''"
        ).select()
    return spark.read.options(**DIALECT).csv(path, header=True).select()


def read_records(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read records as string columns named by :func:`column_names`, plus ``LOCATION_COLUMNS``.

    Short records are padded with nulls. A record with more fields than the header fails the read.
    """
    names = column_names(header)
    schema = ", ".join(f"{quoted(name)} string" for name in [*names, _CORRUPT_RECORD])
    options = DIALECT | {"columnNameOfCorruptRecord": _CORRUPT_RECORD}
    if _has_unclosed_quotes(spark, path):
        fields = from_csv("value", schema, options)
        records = _read_multiline_records(spark, path).withColumn("fields", fields)
        records = records.select("fields.*", *LOCATION_COLUMNS)
    else:
        # Spark can validate each file's header against the schema only if no column was renamed.
        is_renamed = names != [name.lower() for name in header]
        reader = spark.read.options(**options, header=True, enforceSchema=is_renamed)
        records = _with_location(reader.csv(path, schema))
    is_short = f"regexp_count({_CORRUPT_RECORD} || ',', r'{_LENIENT_FIELD_PATTERN},') <= {len(header)}"
    error_message = (
        f"{string_literal(f'Malformed record in {path}: ')} || {_CORRUPT_RECORD}"
    )
    validated = records.filter(
        f"IF({_CORRUPT_RECORD} IS NULL OR {is_short}, true, raise_error({error_message}))"
    )
    return validated.drop(_CORRUPT_RECORD)


def _all_fields_match_sql(field_pattern: str, line_sql: str) -> str:
    return rf"({line_sql} RLIKE r'\A\x{{FEFF}}?+{field_pattern}(?:,{field_pattern})*+\r?\z')"


def _ends_in_quotes_sql(starts_open: bool) -> str:
    """Build a SQL predicate for whether the line in ``value`` ends inside a quoted field."""
    line_sql = """'"' || value""" if starts_open else "value"
    return f"""IF(contains(value, '"'), NOT {_all_fields_match_sql(_LENIENT_FIELD_PATTERN, line_sql)}, {starts_open})"""


def _has_unclosed_quotes(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.text(path)
        .filter(_ends_in_quotes_sql(starts_open=False))
        .isEmpty()
    )


def _with_location(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"{expression} AS {name}" for name, expression in LOCATION_COLUMNS.items()),
    )


def _with_prior_quote_state(
    transitions: DataFrame, partition_by: str, order: str
) -> DataFrame:
    """Add the quote state at the start of each row by composing the preceding state transitions.

    ``if_closed`` and ``if_open`` indicate whether a row ends inside a quoted field when it starts
    outside or inside one, respectively. ``was_if_closed`` and ``was_if_open`` indicate the same for
    all preceding rows in the window partition combined. A transition preserves, toggles or resets
    the state, so only the toggles since the last reset matter.
    """
    preceding_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    toggle_parity = (
        f"coalesce(count_if(if_closed AND NOT if_open) {preceding_window}, 0) % 2 = 1"
    )
    last_reset = f"last(IF(if_closed = if_open, if_open != _flipped, NULL), true) {preceding_window}"
    return (
        transitions.selectExpr("*", f"{toggle_parity} AS _flipped")
        .selectExpr("*", f"{last_reset} AS _fixed")
        .selectExpr(
            *transitions.columns,
            "coalesce(_fixed, false) != _flipped AS was_if_closed",
            "coalesce(_fixed, true) != _flipped AS was_if_open",
        )
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``running_record`` number and ``continues`` and ``ends_open`` flags.

    Each file split is evaluated for both possible initial quote states. Composing the transitions
    of a file's splits in order then resolves the actual initial state of each split.
    """
    lines = _with_location(spark.read.text(path, lineSep="\n")).selectExpr(
        "*",
        f"{_ends_in_quotes_sql(False)} AS if_closed",
        f"{_ends_in_quotes_sql(True)} AS if_open",
    )
    lines = _with_prior_quote_state(lines, "_file, _offset", "_place")
    lines = materialize_as_parquet(lines, "csv-lines")
    split_transitions = lines.groupBy("_file", "_offset").agg(
        *(
            expr(
                f"max_by(IF(was_{initial_state}, if_open, if_closed), _place) AS {initial_state}"
            )
            for initial_state in ("if_closed", "if_open")
        )
    )
    split_start_states = _with_prior_quote_state(
        split_transitions, "_file", "_offset"
    ).selectExpr("_file", "_offset", "was_if_closed AS split_starts_open")
    line_states = (
        join_lookup(lines, split_start_states, ["_file", "_offset"])
        .selectExpr(
            "*", "IF(split_starts_open, was_if_open, was_if_closed) AS continues"
        )
        .selectExpr(
            "value",
            *LOCATION_COLUMNS,
            "continues",
            "IF(continues, if_open, if_closed) AS ends_open",
            "1 AS line",
            "int(NOT continues) AS record",
        )
    )
    return with_running_totals(
        line_states, ["_file"], struct("_offset", "_place"), ["line", "record"]
    )


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the text (``value``) and ``LOCATION_COLUMNS`` of every record after the header."""
    lines = materialize_as_parquet(_read_numbered_lines(spark, path), "csv-lines")
    cleaned_line = csv_text.clean_line("value", "running_line = 1")
    if lines.filter("running_line = 1").selectExpr(cleaned_line).distinct().count() > 1:
        raise ValueError(f"The parts of {path} have different headers")

    # Validate each line before reassembling records, so that a stray opening quote cannot pull
    # the rest of its file into a single task.
    fragments = lines.filter("continues OR ends_open")
    balanced_line = """IF(continues, '"', '') || value || IF(ends_open, '"', '')"""
    quote_checks = fragments.selectExpr(
        "running_line",
        "ends_open AND running_line = total_line AS is_unclosed",
        f"NOT {_all_fields_match_sql(_STRICT_FIELD_PATTERN, balanced_line)} AS is_misplaced",
    )
    if (
        first_error := quote_checks.filter("is_unclosed OR is_misplaced")
        .orderBy("running_line")
        .first()
    ):
        if first_error.is_misplaced:
            raise ValueError(
                f"Wrongly quoted record in {path} at line {first_error.running_line}"
            )
        raise ValueError(f"A quote in {path} is not closed")

    sorted_lines = (
        "sort_array(collect_list(struct(running_line, _offset, _place, value)))"
    )
    reassembled = (
        fragments.groupBy("_file", "running_record")
        .agg(expr(f"{sorted_lines} AS lines"))
        .selectExpr(
            "_file",
            *(
                f"lines[0].{name} AS {name}"
                for name in ("_offset", "_place", "running_line")
            ),
            "array_join(lines.value, char(10)) AS value",
        )
    )
    return (
        reassembled.unionByName(
            lines.filter("NOT (continues OR ends_open)").select(reassembled.columns)
        )
        .filter("running_line > 1")
        .selectExpr(f"{cleaned_line} AS value", *LOCATION_COLUMNS)
        .filter("trim(value) != ''")
    )

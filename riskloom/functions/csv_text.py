"""SQL expressions for splitting CSV lines and parsing their fields.

Each function takes and returns SQL expression strings. Spark's ``from_csv`` requires one schema for
all rows and tolerates malformed quoting, so it cannot audit files with differing columns.
"""

from __future__ import annotations

# Null markers used by spreadsheet and dataframe exports. 'XNA' is not treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
# Fast path: numbers in this common format cannot overflow.
_PLAIN_NUMBER = r"\A-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_BYTE_ORDER_MARK = r"\x{FEFF}"


def clean_line(line: str, is_first: str) -> str:
    """Strip the trailing carriage return and, on a file's first line, the byte-order mark."""
    return (
        rf"CASE WHEN {is_first} THEN regexp_replace({line}, r'\A{_BYTE_ORDER_MARK}|\r\z', '')"
        rf" WHEN endswith({line}, char(13)) THEN left({line}, length({line}) - 1)"
        f" ELSE {line} END"
    )


def has_valid_quoting(line: str) -> str:
    """Check that every field is either correctly quoted or contains no double quotes."""
    return f"{line} RLIKE r'{_VALID_CSV_LINE}'"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {has_valid_quoting(line)}"
        f" THEN regexp_extract_all({line} || ',', r'({_FIELD}),', 1) END"
    )


def unquote_field(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner_text = f"substring({field}, 2, length({field}) - 2)"
    return (
        f"""IF(startswith({field}, '"'), replace({inner_text}, '""', '"'), {field})"""
    )


def value_or_null(text: str) -> str:
    """Replace empty strings and null markers with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"IF({text} IN ({tokens}), NULL, {text})"


def as_number(text: str) -> str:
    """Parse the text as a double; null unless it is a finite decimal number."""
    parsed = f"try_cast({text} AS DOUBLE)"
    is_finite = f"{text} RLIKE r'{_NUMBER}' AND abs({parsed}) < double('inf')"
    return f"IF({text} RLIKE r'{_PLAIN_NUMBER}' OR {is_finite}, {parsed}, NULL)"


def as_integer(text: str) -> str:
    """Parse the text as a bigint; null unless it is a 64-bit integer with no point or exponent."""
    return f"IF({text} RLIKE r'{_INTEGER}', try_cast({text} AS BIGINT), NULL)"

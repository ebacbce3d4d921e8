"""Helpers for building Spark SQL expression strings.

Projections over a hundred feature columns are passed to Spark as SQL in a single call, which is far
cheaper than building every expression from Column objects.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return a full-precision double literal, or a typed null for ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_literal(text: str) -> str:
    """Return a string literal, hex-encoded so that its content is never parsed as SQL."""
    return f"string(X'{text.encode().hex()}')"


def array_of(elements: Iterable[str]) -> str:
    """Return a SQL array of the given expressions."""
    return f"array({', '.join(elements)})"

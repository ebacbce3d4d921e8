"""Ordinal encoding, in sorted order, for categorical columns of any cardinality.

``StringIndexer`` collects every distinct value in one process. Here the codes stay in a distributed
table, so a column such as the employer's name may have as many values as the data has rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.sql_text import array_of, quoted, string_literal
from riskloom.operators.frames import replace_columns
from riskloom.operators.lookup import LookupTable
from riskloom.operators.ordering import with_rank
from riskloom.sources.sinks import write_table
from riskloom.workspace import materialize

# A column within both limits is encoded with an inline map expression and needs no join.
MAX_INLINE_CATEGORIES = 100
MAX_INLINE_CATEGORY_BYTES = 200


def category_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``feature`` and non-null ``category`` in a single scan."""
    pairs = array_of(
        f"struct({string_literal(name)}, string({quoted(name)}))" for name in names
    )
    return (
        df.selectExpr(
            f"inline(CAST({pairs} AS ARRAY<STRUCT<feature STRING, category STRING>>))"
        )
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(expr("count(*) AS n"))
    )


def category_codes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return :func:`category_counts` with ``code``, the 0-based rank by Unicode code point."""
    ranked_df = with_rank(category_counts(df, names), ["feature"], "category", "code")
    return ranked_df.selectExpr("feature", "category", "int(code) AS code", "n")


@dataclass(frozen=True)
class _Vocabulary:
    """Driver-side summary of one column's codes; ``categories`` is None if too large to inline."""

    size: int
    mode_code: int
    categories: list[str] | None


class CategoryEncoder:
    """Fitted ordinal encoder. Nulls get the mode's code, and unseen values the next unused code."""

    def __init__(self, names: Sequence[str], codes: DataFrame):
        self.names = list(names)
        self.codes = materialize(codes)
        self._vocabularies = _vocabularies(self.codes)
        self._lookups = {
            name: self._lookup(name)
            for name, vocabulary in self._vocabularies.items()
            if vocabulary.categories is None
        }

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> CategoryEncoder:
        """Learn the codes and modes of the named string columns."""
        return cls(names, category_codes(df, names))

    @classmethod
    def load(
        cls, spark: SparkSession, names: Sequence[str], path: str
    ) -> CategoryEncoder:
        """Load an encoder from the codes written by :meth:`save`."""
        return cls(names, spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the codes with their counts, which also determine the modes."""
        write_table(self.codes, path)

    def has_values(self, name: str) -> bool:
        """Return whether the column had any non-null value when the encoder was fitted."""
        return name in self._vocabularies

    def mode_code(self, name: str) -> int:
        """Return the code of the most frequent category. The column must have fitted values."""
        return self._vocabularies[name].mode_code

    def encode(self, df: DataFrame, keep_nulls: bool = False) -> DataFrame:
        """Replace the columns with integer codes; a column with no fitted values becomes null.

        With ``keep_nulls``, the output is null exactly where the input is, for the caller to impute.
        """
        for name, lookup in self._lookups.items():
            keyed_df = df.selectExpr("*", f"string({quoted(name)}) AS _category")
            df = lookup.join(keyed_df, "left").drop("_category")
        code_exprs = {name: self._code(name, keep_nulls) for name in self.names}
        return replace_columns(df, code_exprs).drop(
            *map(self._joined_code, self._lookups)
        )

    def _joined_code(self, name: str) -> str:
        return f"_code_{self.names.index(name)}"

    def _lookup(self, name: str) -> LookupTable:
        codes = self.codes.filter(f"feature = {string_literal(name)}")
        lookup_df = codes.selectExpr(
            "category AS _category", f"code AS {self._joined_code(name)}"
        )
        return LookupTable(lookup_df, ["_category"])

    def _code(self, name: str, keep_nulls: bool) -> str:
        if not self.has_values(name):
            return f"IF({quoted(name)} IS NULL, NULL, 0)" if keep_nulls else "int(NULL)"
        vocabulary = self._vocabularies[name]
        if vocabulary.categories is None:
            code_sql = self._joined_code(name)
        else:
            literals = map(string_literal, vocabulary.categories)
            entries = ", ".join(
                f"{literal}, {code}" for code, literal in enumerate(literals)
            )
            code_sql = f"map({entries})[string({quoted(name)})]"
        null_code = "NULL" if keep_nulls else vocabulary.mode_code
        return f"IF({quoted(name)} IS NULL, {null_code}, coalesce({code_sql}, {vocabulary.size}))"


def _vocabularies(codes: DataFrame) -> dict[str, _Vocabulary]:
    can_inline = f"code < {MAX_INLINE_CATEGORIES} AND octet_length(category) <= {MAX_INLINE_CATEGORY_BYTES}"
    entries_sql = (
        f"sort_array(collect_list(struct(code, category)) FILTER (WHERE {can_inline}))"
    )
    summaries = codes.groupBy("feature").agg(
        expr("count(*) AS size"),
        expr("min_by(code, struct(-n, code)) AS mode_code"),
        expr(f"IF(bool_and({can_inline}), {entries_sql}.category, NULL) AS categories"),
    )
    return {feature: _Vocabulary(*summary) for feature, *summary in summaries.collect()}

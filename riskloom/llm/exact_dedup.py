"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL.

Each input partition is a leaf that holds sorted runs of its distinct digests. Runs are merged along
a binomial tree of radix ``fan_in``: in round r, a node sends its runs to the node whose r-th digit
is zero. The receiver merges them and keeps one entry per text, with the smallest identifier, so
even a heavily duplicated text takes at most one entry in any run.

The digests are also range-partitioned, and each range is merged independently. This keeps runs
short and distributes every round, including the last, across the cluster.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from riskloom.llm.corpus import select_id_and_text, drop_rejected_rows, text_hash
from riskloom.operators.lookup import join_lookup
from riskloom.workspace import materialize

FAN_IN = 8
RUN_LENGTH = 1024

_PREFIX_DIGITS = 15


def exact_duplicates(
    documents: DataFrame,
    *,
    keep: str = "smallest",
    fold_case: bool = False,
    fan_in: int = FAN_IN,
    run_length: int = RUN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, text_hash`` for each document.

    ``keep`` selects whether the 'smallest' or 'largest' id in each duplicate group is retained.
    ``fold_case`` lowercases only A-Z before comparing. To guard against SHA-256 collisions, every
    merge also compares the text length and a second, independent hash.

    Null and empty texts are treated as equal, and texts are never truncated. Rows with duplicate
    ids all count towards ``group_size``; each is evaluated on its own text, identified by
    ``text_hash``. Rows with a null id are also counted and kept, but never supply a ``keep_id``.
    Empty input produces an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def apply_id_order(ids: Column) -> Column:
        # Bitwise NOT reverses the order of all bigints and is its own inverse.
        return bitwise_not(ids) if keep == "largest" else ids

    digests = materialize(
        _compute_digests(
            select_id_and_text(documents, id_column, text_column), fold_case
        )
    )
    n_rows, max_partition_id = digests.selectExpr(
        "count(*)", "coalesce(max(node), 0)"
    ).first()

    entries = digests.withColumn("identifier", apply_id_order(col("doc_id")))
    runs = _build_sorted_runs(entries, n_ranges=max(1, math.ceil(n_rows / run_length)))
    stride = 1
    while stride <= max_partition_id:
        stride *= fan_in
        runs = _merge_round(runs, stride)

    # Use inline_outer: with inline, Spark re-evaluates the last merge to filter out empty runs.
    groups = (
        runs.selectExpr("inline_outer(run)")
        .filter("copies > 1")
        .select(
            "content.*", apply_id_order(col("identifier")).alias("keep_id"), "copies"
        )
    )
    members = digests.select("doc_id", "content.*", "text_hash")
    return join_lookup(
        members, groups, ["sha256", "n_bytes", "second_hash"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "sha256 AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Deduplicate documents using :func:`exact_duplicates`, preserving all columns.

    Rows with the same id and text are reduced to a single row.
    """
    results = exact_duplicates(
        documents, id_column=id_column, text_column=text_column, **options
    )
    return drop_rejected_rows(
        documents, results.filter("group_size > 1"), id_column, text_column
    )


def _compute_digests(texts: DataFrame, fold_case: bool) -> DataFrame:
    texts = texts.select("*", text_hash())
    if fold_case:
        lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
        texts = texts.withColumn("text", lowercased)
    content_key = struct(
        sha2("text", 256).alias("sha256"),
        octet_length("text").alias("n_bytes"),
        xxhash64("text").alias("second_hash"),
    )
    node = spark_partition_id()
    return texts.select(
        "doc_id", "text_hash", content_key.alias("content"), node.alias("node")
    )


def _build_sorted_runs(entries: DataFrame, n_ranges: int) -> DataFrame:
    """Build a sorted ``run`` of ``content, identifier, copies`` per leaf and digest range."""
    range_width = -(-(16**_PREFIX_DIGITS) // n_ranges)
    prefix_sql = f"bigint(conv(left(content.sha256, {_PREFIX_DIGITS}), 16, 10))"
    return (
        entries.groupBy("node", "content")
        .agg(F.min("identifier").alias("identifier"), count("*").alias("copies"))
        .groupBy("node", expr(f"{prefix_sql} div {range_width} AS digest_range"))
        .agg(
            expr("sort_array(collect_list(struct(content, identifier, copies))) AS run")
        )
    )


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge the runs of each group of ``stride`` consecutive leaves into its first leaf."""
    group_starts_sql = """filter(
        sequence(0, size(merged) - 1),
        place -> NOT (get(merged, place - 1).content <=> merged[place].content))"""
    groups_sql = """transform(
        firsts,
        (place, n) -> transform(
            sequence(place, coalesce(get(firsts, n + 1), size(merged)) - 1), i -> merged[i]))"""
    deduplicated_sql = f"""transform({groups_sql}, equal -> struct(
        equal[0].content AS content,
        array_min(equal.identifier) AS identifier,
        aggregate(equal.copies, 0L, (total, copies) -> total + copies) AS copies))"""
    return (
        runs.groupBy(expr(f"node - node % {stride} AS node"), "digest_range")
        .agg(expr("sort_array(flatten(collect_list(run))) AS merged"))
        .withColumn("firsts", expr(group_starts_sql))
        .selectExpr("node", "digest_range", f"{deduplicated_sql} AS run")
    )

"""Tests for exact deduplication using a tree merge."""

import hashlib

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, deduplicate_rows, folded


def brute_force_dedup(rows, select_id, normalize):
    for doc_id, text in rows:
        group_ids = [
            i for i, other_text in rows if normalize(other_text) == normalize(text)
        ]
        keep_id = select_id((i for i in group_ids if i is not None), default=None)
        digest = hashlib.sha256(normalize(text).encode()).hexdigest()
        yield doc_id, keep_id, len(group_ids), doc_id in (None, keep_id), digest


@pytest.mark.parametrize("fan_in, run_length", [(2, 1000), (3, 7), (16, 1)])
def test_tree_merge_matches_brute_force(documents, as_if_large, fan_in, run_length):
    rows = [
        (n * 37 % 301 - 150, "hot" if n % 3 == 0 else f"text {n % 80}")
        for n in range(300)
    ]
    groups_df = exact_duplicates(
        documents(rows).repartition(11), fan_in=fan_in, run_length=run_length
    )
    assert_same_rows(groups_df.drop("text_hash"), brute_force_dedup(rows, min, str))


def test_case_folding_applies_only_to_ascii(documents):
    rows = [*enumerate(["Ab", "aB", "ab ", "É", "é", "\u212a", "k"]), (None, "AB")]
    groups_df = exact_duplicates(documents(rows), keep="largest", fold_case=True)
    assert_same_rows(groups_df.drop("text_hash"), brute_force_dedup(rows, max, folded))
    assert groups_df.filter("NOT kept").count() == 1


def test_handles_edge_case_documents(odd_documents, documents):
    groups_df = exact_duplicates(odd_documents, keep="largest", fold_case=True)
    assert_same_rows(
        groups_df.drop("text_hash"), brute_force_dedup(EDGE_CASE_DOCUMENTS, max, folded)
    )
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert_same_rows(
        deduped_df,
        deduplicate_rows(row for row in odd_documents.collect() if row.doc_id != 2),
    )
    assert exact_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("large", [False, True])
def test_removes_duplicates_but_keeps_distinct_texts_with_same_id(
    frame, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    duplicate_rows = [(7, "hot", f"crawl {n % 5}") for n in range(90)]
    other_rows = [(1, "copied", None), (2, "copied", None), (2, "its own", None)]
    df = frame(
        "key int, body string, source string", duplicate_rows + other_rows
    ).repartition(4)
    deduped_df = drop_exact_duplicates(df, "key", "body")
    assert_same_rows(
        deduped_df, [(7, "hot", "crawl 0"), (1, "copied", None), (2, "its own", None)]
    )


def test_duplicate_groups_match_reference_sql(spark, small_dir):
    groups_df = queries.exact_duplicate_groups(spark, small_dir)
    assert_matches_sql(groups_df, small_dir, queries_sql.EXACT_DUPLICATE_GROUPS)

"""Tests for benchmark decontamination, using synthetic items and corrupted copies of them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import qgram_filter, queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from riskloom.llm.qgram_filter import MatchRule, build_index, find_item_matches
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import LONG_TEXT, EDGE_CASE_DOCUMENTS

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "A ferry leaves the northern quay every forty minutes and needs a quarter of an hour to cross. "
    "How many crossings can its two captains finish between sunrise and the évening bell?"
)
SHORT_QUESTION = "Which moon of Saturn has lakes?"


def fewest_edits(passage, text):
    """Return the minimum edit distance from the passage to any substring, using full alignment."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (chars != passage_char)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


@pytest.mark.parametrize("hits_per_step", [2**20, 40])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_per_step):
    monkeypatch.setattr(qgram_filter, "HITS_PER_STEP", hits_per_step)
    rule = MatchRule(
        passage_chars=30, passage_step=10, error_rate=0.14, gram_chars=4, min_chars=15
    )
    rng = random.Random(5)

    def random_text(n):
        return "".join(rng.choices("abcя", k=n))

    def mutate(text):
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_text(rng.randrange(3))
                + text[pos + rng.randrange(3) :]
            )
        return text

    items = [random_text(n) for n in (15, 22, 30, 47, 60)] + ["a" * 35]
    texts = [
        random_text(rng.choice([0, 20]))
        + mutate(rng.choice(items))
        + random_text(rng.choice([0, 20]))
        for _ in range(150)
    ]
    expected = {}
    for text_idx, text in enumerate(texts):
        for item_idx, item in enumerate(items):
            passages = [item[s : s + 30] for s in range(0, len(item) - 30, 10)] + [
                item[-30:]
            ]
            edits = min(fewest_edits(passage, text) for passage in passages)
            if edits <= 0.14 * len(passages[0]):
                expected[text_idx, item_idx] = edits
    actual = {}
    for batch in find_item_matches(
        pa.array(texts), build_index(pa.array(items), rule), rule
    ):
        for text_idx, item_idx, edits in zip(*batch):
            actual[text_idx, item_idx] = min(
                edits, actual.get((text_idx, item_idx), edits)
            )
    assert actual == expected and 50 < len(expected) < 150


@pytest.mark.parametrize("block_chars", [10**6, 10])
def test_matches_only_contaminated_documents(documents, frame, block_chars):
    texts = [
        f"Intro. {QUESTION} Outro.",
        QUESTION.upper().replace(" ", "!!\n "),
        QUESTION[35:150],
        "which moon of Satrun has lakes",
        LONG_TEXT + " " + SHORT_QUESTION,
        "It is said that which moon of",
        "Saturn has lakes and that a ferry leaves the northern quay.",
        " ".join(reversed(QUESTION.split())),
    ]
    items_df = frame(ITEM_SCHEMA, [(7, QUESTION), (8, SHORT_QUESTION), (9, "Intro")])
    matches_df = benchmark_matches(
        documents(texts).coalesce(1), items_df, block_chars=block_chars
    )
    assert_same_rows(
        matches_df, [(0, 7, 0), (1, 7, 0), (2, 7, 0), (3, 8, 2), (4, 8, 0)]
    )


def test_handles_edge_case_documents_and_items(odd_documents, documents, frame):
    rows = [(1, None), (2, ""), (3, "?!"), (4, LONG_TEXT[-90:]), (4, LONG_TEXT[-90:])]
    items_df = frame(ITEM_SCHEMA, [*rows, (None, LONG_TEXT[:5000])]).selectExpr(
        "*", "0 AS doc_id"
    )
    expected = [
        (doc_id, True, 2, 4, 0) if text == LONG_TEXT else (doc_id, False, 0, None, None)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(flag_contamination(odd_documents, items_df), expected)
    assert_same_rows(
        drop_contaminated(odd_documents, items_df), odd_documents.collect()[:-1]
    )
    assert benchmark_matches(odd_documents, frame(ITEM_SCHEMA, [])).collect() == []
    assert flag_contamination(documents([]), items_df).collect() == []


def test_drops_contaminated_rows_by_text_regardless_of_id(documents, frame):
    clean_rows = [(1, "Nothing to see."), (1, "Nothing to see."), (None, "Nor here.")]
    docs_df = documents([*clean_rows, (1, QUESTION), (None, QUESTION)])
    assert_same_rows(
        drop_contaminated(docs_df, frame(ITEM_SCHEMA, [(7, QUESTION)])), clean_rows
    )


def test_rejects_match_rule_that_allows_false_negatives():
    with pytest.raises(ValueError, match="could share no q-gram"):
        MatchRule(error_rate=0.2)


def test_sample_contamination_flags_match_substring_search(spark, small_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(row.text)
        for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]
    rows = read_corpus_table(spark, small_dir, "documents").collect()
    texts = {row.doc_id: normalize(row.text) for row in rows}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    flags_df = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(flags_df, expected)

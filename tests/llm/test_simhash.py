"""Tests comparing SimHash fingerprints, the trie join and connected components to brute force."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from riskloom.llm import hamming_trie, queries
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, deduplicate_rows, tokenize_words


def fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints.items(), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]


def generate_clustered_fingerprints(n, seed):
    """Generate chains and near misses by flipping up to four bits of an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < n:
        bits_to_flip = rng.sample(range(64), rng.randrange(5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def signed(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_within_bucket_once(monkeypatch, max_distance):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 50)
    entries = sorted(
        {(bits % 3, bits) for bits in generate_clustered_fingerprints(500, 1)}
    )
    buckets, hashes = zip(*entries)
    tries = hamming_trie.FingerprintTries(
        np.array(buckets), np.array(hashes, np.uint64)
    )
    actual = [
        tuple(sorted(p))
        for batch in tries.close_pairs(max_distance)
        for p in zip(*batch)
    ]
    all_close_pairs = close_pairs(dict(enumerate(hashes)), max_distance)
    assert sorted(actual) == [
        (i, j) for i, j in all_close_pairs if buckets[i] == buckets[j]
    ]


@pytest.mark.parametrize("max_distance, bucket_size", [(2, 50_000), (2, 60), (3, 150)])
def test_splitting_oversized_buckets_preserves_components(
    frame, max_distance, bucket_size
):
    hashes = {
        n * 7 % 401: bits
        for n, bits in enumerate(generate_clustered_fingerprints(400, 2))
    }
    df = frame(
        "doc_id bigint, fingerprint bigint", [(i, signed(v)) for i, v in hashes.items()]
    )
    components_df = fingerprint_components(df, max_distance, bucket_size).drop(
        "fingerprint"
    )
    assert_same_rows(
        components_df,
        find_connected_components(hashes, close_pairs(hashes, max_distance)).items(),
    )


def test_connected_components_handles_long_chains_and_star_graphs(frame):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((200, n) for n in range(100, 130)),
        (300, 301),
    ]
    components_df = connected_components(
        frame("parent bigint, node bigint", map(sorted, edges))
    )
    roots = find_connected_components(set(itertools.chain(*edges)), edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_resolves_large_star_graph_without_broadcast(frame, as_if_large):
    edges = [(n, 500) for n in range(501, 600)] + [(500, n) for n in range(60)]
    components_df = connected_components(frame("node bigint, parent bigint", edges))
    assert_same_rows(
        components_df, [(node, 0) for node in [*range(1, 60), *range(500, 600)]]
    )


def test_components_link_by_fingerprint_regardless_of_id(frame):
    connected_rows = [(1, 0b0000), (None, 0b0011), (2, 0b1111)]
    df = frame("doc_id bigint, fingerprint bigint", [*connected_rows, (2, -1), (3, -2)])
    components_df = fingerprint_components(df)
    assert_same_rows(
        components_df, [*((*row, 1) for row in connected_rows), (2, -1, 2), (3, -2, 2)]
    )


def test_drops_near_duplicates_by_text_regardless_of_id(documents):
    unique_rows = [(1, "a b c d"), (2, "e f g h"), (None, "i j k l")]
    docs_df = documents([*unique_rows, (2, "A b  c d"), (None, "e f g h")])
    assert_same_rows(drop_near_duplicates(docs_df), unique_rows)


def test_handles_edge_case_documents(odd_documents, documents):
    expected = [
        (i, signed(fingerprint(t)), 1 if i in (2, 3) else i)
        for i, t in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(near_duplicates(odd_documents).drop("text_hash"), expected)
    unique_rows = deduplicate_rows(
        row for row in odd_documents.collect() if row.doc_id not in (2, 3)
    )
    assert_same_rows(drop_near_duplicates(odd_documents), unique_rows)
    assert near_duplicates(documents([])).collect() == []


def test_fingerprints_handle_short_texts_and_tied_bit_counts(documents):
    texts = ["", "One", " a\x0bB ", "a b c", "a b c d", "a b\x1fc É", "a a a a a b", ""]
    fingerprints_df = near_duplicates(documents(texts).coalesce(1)).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        fingerprints_df, enumerate(signed(fingerprint(text)) for text in texts)
    )


def test_sample_near_duplicate_groups_match_brute_force(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    hashes = {doc_id: fingerprint(text) for doc_id, text in rows}
    roots = find_connected_components(hashes, close_pairs(hashes, 2))
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id]) for doc_id, bits in hashes.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)

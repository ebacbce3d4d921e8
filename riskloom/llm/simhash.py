"""Near-duplicate detection using SimHash and a self-join of binary tries.

Fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` bit blocks. Distinct
fingerprints are therefore bucketed by each block, and each bucket's trie is self-joined within a
task. Oversized buckets are split again by blocks of their remaining bits, which also preserves
every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit

from riskloom.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    segment_ids,
    ragged_ranges,
    split_words,
)
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import (
    select_id_and_text,
    drop_rejected_rows,
    text_hash,
    text_udf,
)
from riskloom.llm.hamming_trie import BITS, FingerprintTries, label_components
from riskloom.operators.lookup import LookupTable, join_lookup
from riskloom.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 50_000


def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, text_hash`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. Each of the 64 fingerprint bits is 1 if
    it is set in more than half of the shingles' XXH64 hashes. Documents within Hamming distance
    ``max_distance`` are linked, and ``component_id`` is the smallest id in the connected component.

    A text shorter than ``shingle_words`` words forms a single shingle. Null, empty and blank texts
    have fingerprint zero, which is matched like any other. Duplicate rows are preserved. Rows are
    linked only by fingerprint, never by id; ``text_hash`` distinguishes rows that share an id. Rows
    with a null id are linked normally, and ``component_id`` is null if all ids in the component are
    null. Empty input returns an empty result.
    """
    fingerprint = text_udf(partial(simhash, shingle_words=shingle_words), "bigint")(
        "text"
    )
    texts = select_id_and_text(documents, id_column, text_column)
    hashed = materialize(
        texts.select("doc_id", fingerprint.alias("fingerprint"), text_hash())
    )
    components = fingerprint_components(hashed, max_distance)
    return components.select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicates` component.

    Rows with the same id and text are deduplicated. Rows with a null id are kept only if all ids
    in their component are null.
    """
    components = near_duplicates(
        documents, id_column=id_column, text_column=text_column, **options
    )
    keep_flags = components.withColumn("kept", expr("doc_id <=> component_id"))
    return drop_rejected_rows(documents, keep_flags, id_column, text_column)


def simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, n_words = split_words(pc.ascii_lower(texts))
    words, offsets = words.cast(pa.string()), lengths_to_offsets(n_words)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = segment_ids(n_shingles)
    starts = ragged_ranges(offsets[:-1], n_shingles)
    shingle_parts = [
        words.take(pa.array(starts + position, mask=position >= n_words[text_ids]))
        for position in range(shingle_words)
    ]
    hashes = hash_strings(
        pc.binary_join_element_wise(*shingle_parts, " ", null_handling="skip")
    )

    # Building per-text byte histograms first takes an eighth of the work of counting every bit.
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint_components(
    hashed: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id, fingerprint``. The input is read twice.

    Each trie holds at most ``bucket_size`` fingerprints; this limit does not affect the result.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of bucket_size"
        )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    buckets = _build_candidate_buckets(
        fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    join_tries = partial(_spanning_edges, max_distance=max_distance)
    edges = buckets.mapInArrow(join_tries, "node bigint, parent bigint")
    labels = _min_component_ids(
        fingerprints, connected_components(edges).toDF("fingerprint", "root")
    )
    return join_lookup(hashed, labels, ["fingerprint"], "left").select(
        *hashed.columns, coalesce("smallest_id", "doc_id").alias("component_id")
    )


def _min_component_ids(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``fingerprint, smallest_id`` for components with more than one document."""
    nodes = roots.union(roots.selectExpr("root AS fingerprint", "root").distinct())
    duplicates = materialize(
        fingerprints.join(nodes, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    min_ids = duplicates.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    return join_lookup(duplicates, min_ids, ["root"]).select(
        "fingerprint", "smallest_id"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Bucket fingerprints so that every pair within ``max_distance`` shares a ``members`` list."""
    keys = ["mask", "agreed"]
    pending, masks, completed = fingerprints.withColumn("mask", lit(0)), [0], []
    while masks:
        mask_cases = " ".join(
            f"WHEN {mask}L THEN array({', '.join(f'{m}L' for m in _refine_mask(mask, max_distance))})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(CASE mask {mask_cases} END) AS mask"
        ).withColumn("agreed", expr("fingerprint & mask"))
        sizes = bucketed.groupBy(*keys).count()
        oversized = LookupTable(
            sizes.filter(col("count") > bucket_size).select(*keys), keys
        )
        masks = [
            row.mask for row in oversized.table.select("mask").distinct().collect()
        ]
        completed.append(oversized.join(bucketed, "left_anti"))
        if masks:
            pending = materialize(oversized.join(bucketed, "left_semi"))
    return (
        reduce(DataFrame.unionByName, completed)
        .groupBy(*keys)
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each of ``max_distance + 1`` blocks of unset bits, as signed ints."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    blocks = np.array_split(
        np.array(unset_bits, np.uint64).view(np.int64), max_distance + 1
    )
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each bucket's trie and emit at most one edge per node instead of all pairs."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        buckets = segment_ids(batch["members"].value_lengths().to_numpy())
        fingerprints = members.view(np.uint64)
        order = np.lexsort((fingerprints, buckets))
        nodes, node_indices = np.unique(members[order], return_inverse=True)
        pairs = FingerprintTries(buckets, fingerprints[order]).close_pairs(max_distance)
        edges = ((node_indices[left], node_indices[right]) for left, right in pairs)
        parents = nodes[label_components(len(nodes), edges)]
        has_parent = parents != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": parents[has_parent]}
        )

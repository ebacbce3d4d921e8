"""Detect benchmark contamination in documents, including partial and approximate matches.

The benchmark is indexed and broadcast in blocks of bounded size, and the documents are scanned in
place once per block. Only the matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from riskloom.llm.arrays import text_slices
from riskloom.llm.corpus import (
    as_long,
    select_id_and_text,
    drop_rejected_rows,
    text_hash,
)
from riskloom.llm.qgram_filter import (
    MatchRule,
    PassageIndex,
    build_index,
    find_item_matches,
)
from riskloom.operators.lookup import join_lookup
from riskloom.workspace import materialize

# A block of this many characters has an index of about 64 MiB.
BLOCK_CHARS = 2_000_000

_SCAN_BYTES = 2**18
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, edits int"


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, item_id, edits`` for each benchmark item found in each document.

    ``benchmark`` must have the columns ``item_id`` and ``text``. ``edits`` is the edit distance of
    the item's best-matching passage under ``rule``. Texts are never truncated. Null and empty texts
    on either side never match. Duplicate rows produce one match, and empty input produces none.
    """
    matches = _passage_matches(
        documents, benchmark, id_column, text_column, rule, block_chars
    )
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, first_item_id, fewest_edits`` for each document.

    The last two columns are null for clean documents. Rows with the same id get the same result,
    and rows with a null id are reported as clean. Options are passed to :func:`benchmark_matches`.
    """
    match_stats = (
        benchmark_matches(documents, benchmark, id_column=id_column, **options)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.min("edits").alias("fewest_edits"),
        )
    )
    doc_ids = documents.select(as_long(id_column, "doc_id"))
    return join_lookup(doc_ids, match_stats, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "first_item_id",
        "fewest_edits",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop documents matched by :func:`benchmark_matches`, preserving all columns.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    matches = _passage_matches(documents, benchmark, id_column, text_column, **options)
    rejected = matches.withColumn("kept", lit(False))
    return drop_rejected_rows(documents, rejected, id_column, text_column)


def _passage_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per verified passage match; a document-item pair may have several."""
    texts = select_id_and_text(documents, id_column, text_column).select(
        "*", text_hash()
    )
    items = select_id_and_text(benchmark, "item_id", "text").toDF("item_id", "text")
    matches = [
        _match_benchmark_block(texts, block, rule)
        for block in _blocks(items, block_chars)
    ]
    return reduce(DataFrame.unionByName, matches)


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield at least one block of items. Only a single-item block can exceed ``block_chars``."""
    block, n_chars = [], 0
    for item in items.filter("text != ''").toLocalIterator():
        if block and n_chars + len(item.text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text)
    yield block


def _match_benchmark_block(
    texts: DataFrame, block: list[Row], rule: MatchRule
) -> DataFrame:
    block_ids = pa.array([item.item_id for item in block], pa.int64())
    block_index = build_index(
        pa.array([item.text for item in block], pa.string()), rule
    )
    broadcast = texts.sparkSession.sparkContext.broadcast((block_ids, *block_index))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast.value[0]
        index = PassageIndex(*broadcast.value[1:])
        for batch in batches:
            for rows in text_slices(batch["text"], _SCAN_BYTES):
                for text_idx, item_idx, edits in find_item_matches(
                    batch["text"][rows], index, rule
                ):
                    keys = {
                        key: batch[key][rows].take(text_idx)
                        for key in ("doc_id", "text_hash")
                    }
                    yield pa.record_batch(
                        {**keys, "item_id": item_ids.take(item_idx), "edits": edits}
                    )

    matches = materialize(texts.mapInArrow(scan_partition, _MATCH_SCHEMA))
    broadcast.unpersist()
    return matches

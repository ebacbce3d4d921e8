"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The first four filter rows and preserve the
schema; the last returns the position of each document chunk within the packed sequences.

Every stage treats null text as empty, processes text of any length without truncation, accepts
extra columns with arbitrary names and values, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.language_id import drop_unidentified, fit_language_identifier
from riskloom.llm.queries import EXACT_DEDUP_OPTIONS, LANGUAGE_FOLD, packing_manifest
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.workspace import materialize_as_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5.

    The model is trained on rows with a non-null ``lang``; if there are none, all rows are dropped.
    A probability of exactly 0.5 passes. Duplicate rows and null ids get no special handling.
    """
    return drop_unidentified(docs, fit_language_identifier(LANGUAGE_FOLD.others(docs)))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Duplicate rows with the same id collapse to one, and each text without an id is kept once.
    Different texts that share an id are evaluated independently.
    """
    return drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Texts with no words form one cluster. Duplicate rows with the same id collapse to one, and a row
    with a null id is kept only if its cluster has no non-null id. Different texts that share an id
    are evaluated independently.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Each row is checked by text, regardless of id. Clean duplicates and empty texts are all kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens.

    An empty text yields only its end token. Chunks of equal length are placed in id order.
    Duplicate rows and rows with a null id are each packed separately.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs

"""Queries that run each text operator with production settings on a directory's full tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, lower, lpad

from riskloom.llm.chat import format_conversations
from riskloom.llm.corpus import HeldOutFold, read_corpus_table
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.language_id import fit_language_identifier, identify_languages
from riskloom.llm.language_model import fit_ngram_model, score_documents
from riskloom.llm.packing import pack_pieces, tokenize_into_pieces
from riskloom.llm.pseudonyms import pseudonymize
from riskloom.llm.simhash import near_duplicates
from riskloom.llm.site_templates import extract_main_text
from riskloom.llm.toxicity import fit_toxicity_model, score_toxicity

NGRAM_FOLD = HeldOutFold(folds=5, remainder=1)
TOXICITY_FOLD = HeldOutFold(folds=4, remainder=2)
LANGUAGE_FOLD = HeldOutFold(folds=3, remainder=1)
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def training_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as a single text with turn markers and the spans to train on."""
    return format_conversations(read_corpus_table(spark, input_dir, "conversations"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_corpus_table(spark, input_dir, "pages"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of five folds from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    model = fit_ngram_model(NGRAM_FOLD.others(documents))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(documents, model).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    return _with_held_out_flag(scores, NGRAM_FOLD)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    labels = read_corpus_table(spark, input_dir, "labels")
    model = fit_toxicity_model(
        TOXICITY_FOLD.others(documents), TOXICITY_FOLD.others(labels)
    )
    return _with_held_out_flag(score_toxicity(documents, model), TOXICITY_FOLD)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each document's language, holding out one of three folds from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    identifier = fit_language_identifier(LANGUAGE_FOLD.others(documents))
    return _with_held_out_flag(identify_languages(documents, identifier), LANGUAGE_FOLD)


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the newest one (largest id) with the same text, ignoring ASCII case."""
    groups = exact_duplicates(
        read_corpus_table(spark, input_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )
    return groups.drop("text_hash")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component id."""
    components = near_duplicates(read_corpus_table(spark, input_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, input_dir, "benchmark")
    )


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    return pseudonymize(read_corpus_table(spark, input_dir, "documents"))


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_corpus_table(spark, input_dir, "documents"))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum.

    ``tokenizer_dir`` is the directory containing the tokenizer file. It defaults to the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(documents, tokenizer_file, END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _with_held_out_flag(results: DataFrame, fold: HeldOutFold) -> DataFrame:
    return results.select(
        "doc_id", fold.contains().alias("held_out"), *results.columns[1:]
    )

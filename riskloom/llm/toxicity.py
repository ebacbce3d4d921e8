"""Toxicity scoring, trained on confirmed toxic documents and unlabelled text.

No document is treated as a negative example. Spark counts the terms in two bounded samples and
selects those that are significantly more common in the toxic one; their weights are then fitted by
non-negative positive-unlabelled (PU) learning. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from riskloom.llm.arrays import lengths_to_offsets, segment_ids, text_slices
from riskloom.llm.corpus import as_long, select_id_and_text, sampling_score, text_udf
from riskloom.llm.positive_unlabelled import SparseRows, fit_weights
from riskloom.llm.toxic_terms import N_UNPENALISED_COLUMNS, TermBatch, ToxicityModel
from riskloom.workspace import materialize

THRESHOLD = 0.3

_MIN_PRIOR = 1e-6
_TOTALS_SCHEMA = "term bigint, is_positive boolean, texts bigint, strength double"


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings. At most ``max_positives`` plus ``max_unlabelled`` documents are sampled.

    ``prior`` is the fraction of all documents that are toxic, estimated from the labels by default.
    A term is selected only if it occurs in at least ``min_term_texts`` confirmed toxic documents
    and its likelihood-ratio statistic, which accounts for repeated occurrences, reaches
    ``min_evidence``. ``penalty`` is the L1 penalty on term weights, relative to the weight of one
    positive example in the empirical risk.
    """

    prior: float | None = None
    max_positives: int = 4000
    max_unlabelled: int = 16_000
    max_terms: int = 10_000
    min_term_texts: int = 2
    min_evidence: float = 10.8
    min_lift: float = 2.0
    penalty: float = 1.0
    n_steps: int = 400
    learning_rate: float = 0.3
    seed: int = 42


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model. ``labels`` (``doc_id, toxic``) marks confirmed toxic documents with 1.

    Other label values only affect the prior, and null labels are ignored. If there are no positive
    examples, or the prior is 0 or 1, return a constant model that predicts the prior.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    labels = labels.select(as_long("doc_id", "doc_id"), as_long("toxic", "toxic"))
    prior = settings.prior
    if prior is None:
        prior = labels.selectExpr("avg(int(toxic = 1))").first()[0] or 0.0

    positives = _sample_texts(
        texts, labels.filter("toxic = 1"), settings.max_positives, settings.seed
    )
    unlabelled = _sample_texts(texts, texts, settings.max_unlabelled, settings.seed)
    examples = materialize(
        positives.withColumn("is_positive", lit(True))
        .unionByName(unlabelled.withColumn("is_positive", lit(False)))
        .groupBy("is_positive", "doc_id")
        .agg(F.max("text").alias("text"))
    )
    n_positive, n_total = examples.selectExpr(
        "count_if(is_positive)", "count(*)"
    ).first()
    if not n_positive or not 0 < prior < 1:
        p_toxic = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
        return ToxicityModel(
            np.zeros(0, np.uint64), np.array([np.log(p_toxic / (1 - p_toxic)), 0])
        )

    terms = _select_discriminative_terms(
        examples, n_positive, n_total - n_positive, settings
    )
    features, is_positive = _collect_features(examples, terms)
    is_term = np.arange(len(terms) + N_UNPENALISED_COLUMNS) < len(terms)
    penalties = is_term * settings.penalty * prior / n_positive
    weights = fit_weights(
        features,
        is_positive,
        prior,
        penalties,
        settings.n_steps,
        settings.learning_rate,
    )
    keep_mask = ~is_term | (weights != 0)
    return ToxicityModel(terms[keep_mask[is_term]], weights[keep_mask])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for each document.

    The score depends only on the text, which is not truncated. Scores at or above ``threshold`` are
    predicted toxic. Null or empty text scores the same as text with no vocabulary terms. Duplicate
    rows and rows with a null id are scored normally, and empty input gives an empty result.
    """
    return (
        select_id_and_text(documents, id_column, text_column)
        .select("doc_id", text_udf(model.score, "double")("text").alias("score"))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def _sample_texts(
    texts: DataFrame, eligible_df: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample the texts of up to ``limit`` eligible ids, independently of partitioning."""
    ids = (
        eligible_df.select("doc_id").dropna().orderBy(sampling_score(seed)).limit(limit)
    )
    return texts.join(broadcast(ids), "doc_id", "left_semi")


def _select_discriminative_terms(
    examples: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    settings: ToxicityTrainingSettings,
) -> np.ndarray:
    """Select terms with higher mean strength in positives, by a Poisson likelihood-ratio test."""
    top_terms = (
        examples.mapInArrow(_count_terms, _TOTALS_SCHEMA)
        .groupBy("term")
        .agg(
            expr("sum(if(is_positive, texts, 0)) AS positive_texts"),
            expr(f"sum(if(is_positive, strength, 0)) / {n_positive} AS p"),
            expr(
                f"(sum(if(is_positive, 0, strength)) + 0.5D) / {n_unlabelled + 1} AS u"
            ),
        )
        .filter(
            f"positive_texts >= {settings.min_term_texts} AND p > {settings.min_lift} * u"
        )
        .selectExpr("term", f"2 * {n_positive} * (p * ln(p / u) - p + u) AS evidence")
        .filter(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
    )
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
        for label in (True, False):
            texts = batch["text"].filter(is_positive == label)
            for row_slice in text_slices(texts):
                terms, *totals = TermBatch(texts[row_slice]).term_totals()
                columns = [terms.view(np.int64), pa.repeat(label, len(terms)), *totals]
                yield pa.record_batch(
                    columns, ["term", "is_positive", "texts", "strength"]
                )


def _collect_features(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    entries_udf = text_udf(
        partial(_sparse_feature_entries, terms=terms),
        "array<struct<place: int, value: float>>",
    )
    table = examples.select(
        "is_positive", "doc_id", entries_udf("text").alias("entries")
    ).toArrow()
    table = table.sort_by([("is_positive", "ascending"), ("doc_id", "ascending")])
    entries = table["entries"].combine_chunks()
    features = SparseRows(
        (len(table), len(terms) + N_UNPENALISED_COLUMNS),
        segment_ids(entries.value_lengths().to_numpy()),
        entries.flatten().field("place").to_numpy().astype(np.intp),
        entries.flatten().field("value").to_numpy(),
    )
    return features, table["is_positive"].to_numpy()


def _sparse_feature_entries(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    _, rows, columns, values = TermBatch(texts).features(terms)
    order = np.argsort(rows, kind="stable")
    fields = [columns[order].astype(np.int32), values[order].astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["place", "value"])
    return pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(rows)), entries)

"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample, and inference runs on the executors. It classifies every
byte of a text, one window at a time, and averages the probabilities over all bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from riskloom.functions.sql_text import quoted
from riskloom.llm.arrays import segment_ids, ragged_ranges, string_bytes
from riskloom.llm.byte_gru import (
    PADDING,
    Network,
    position_probabilities,
    train_network,
)
from riskloom.llm.corpus import (
    as_long,
    select_id_and_text,
    sampling_score,
    text_or_empty,
    text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MIN_SCORE = 0.5
WINDOW_BYTES = 256

_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Sampling settings and hyperparameters for training the network.

    The sample holds at most ``max_documents``, balanced across languages. Each document contributes
    ``excerpts_per_document`` excerpts of length ``excerpt_bytes`` at pseudorandom offsets.
    """

    max_documents: int = 8000
    excerpts_per_document: int = 8
    excerpt_bytes: int = 64
    n_units: int = 16
    n_steps: int = 300
    batch_excerpts: int = 48
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language labels of its classes, in sorted order."""

    languages: tuple[str, ...]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, averaged over its bytes."""
        data, offsets = string_bytes(pc.utf8_lower(texts))
        lengths = np.diff(offsets)
        n_windows = -(-lengths // WINDOW_BYTES)
        text_idx = segment_ids(n_windows)
        starts = offsets[text_idx] + WINDOW_BYTES * ragged_ranges(
            np.zeros_like(lengths), n_windows
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], offsets[text_idx[batch] + 1], WINDOW_BYTES
            )
            byte_probabilities = position_probabilities(self.network, windows)
            np.add.at(totals, text_idx[batch], byte_probabilities.sum(axis=0).T)
        return np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = self.probabilities(texts.filter(has_letters))
            langs[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def fit_language_identifier(
    labelled: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on rows that have a language label and at least one letter.

    If no rows qualify, the model always predicts 'und'. Ids are used only for deterministic
    sampling, so the result does not depend on how the rows are partitioned.
    """
    examples = labelled.select(
        as_long(id_column, "doc_id"),
        text_or_empty(text_column).alias("text"),
        col(quoted(language_column)).cast("string").alias("lang"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has over {MAX_LANGUAGES} values; is it the language?"
        )
    if not lang_counts:
        return LanguageIdentifier((), None)

    sample = _sample_excerpts(examples, lang_counts, settings).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = string_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    network = train_network(
        _extract_windows(data, offsets[:-1], offsets[1:], settings.excerpt_bytes),
        class_ids,
        n_units=settings.n_units,
        n_steps=settings.n_steps,
        batch_windows=settings.batch_excerpts,
        learning_rate=settings.learning_rate,
        seed=settings.seed,
    )
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each document.

    Predictions use the full text and no other columns. Null texts and texts without letters get
    'und' with score 0. Ties go to the first language in sorted order. Duplicate rows and rows with
    a null id are labelled like any other, and empty input produces an empty result.
    """
    predict_udf = text_udf(identifier.predict, "lang string, score double")
    return (
        select_id_and_text(documents, id_column, text_column)
        .select("doc_id", predict_udf("text").alias("best"))
        .selectExpr("doc_id", "best.lang AS lang_pred", "best.score")
    )


def drop_unidentified(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents whose detected language scores at least ``min_score``, with all columns."""

    def is_identified(texts: pa.Array) -> pa.Array:
        scores = identifier.predict(texts).field("score").to_numpy()
        return pa.array((scores > 0) & (scores >= min_score))

    return documents.filter(
        text_udf(is_identified, "boolean")(text_or_empty(text_column))
    )


def _sample_excerpts(
    examples: DataFrame, lang_counts: dict[str, int], settings: LanguageTrainingSettings
) -> DataFrame:
    """Return ``lang, excerpt`` rows from a document sample stratified by language."""
    n_docs = create_map(*(lit(x) for pair in lang_counts.items() for x in pair))[
        col("lang")
    ]
    # Sampling score times document count approximates a document's rank within its language.
    approx_rank = sampling_score(settings.seed) * n_docs
    lang_quota = max(settings.max_documents / len(lang_counts), settings.batch_excerpts)
    max_start_sql = f"greatest(length(text) - {settings.excerpt_bytes} + 1, 1)"
    start_sql = f"1 + int(pmod(xxhash64(doc_id, n, {settings.seed}), {max_start_sql}))"
    return (
        examples.filter(approx_rank < lang_quota)
        .select(
            approx_rank.alias("place"),
            "lang",
            expr(
                f"""transform(sequence(1, {settings.excerpts_per_document}),
                    n -> substr(text, {start_sql}, {settings.excerpt_bytes})) AS excerpts"""
            ),
        )
        .orderBy("place", "lang", "excerpts")
        .limit(settings.max_documents)
        .selectExpr("lang", "explode(excerpts) AS excerpt")
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return byte windows of shape ``(length, n_windows)``, padded from each end offset onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(PADDING)
    )

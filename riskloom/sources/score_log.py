"""Read the log of historical model scores, with one row per applicant and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import SET
from riskloom.functions.sql_text import string_literal
from riskloom.sources.dataset import load_table
from riskloom.sources.schemas import SCORE_LOG

SCORE_LOG_APPLICANT = "applicant_id"


def load_scores(spark: SparkSession, folder: str, *set_names: str) -> DataFrame:
    """Load the score log from ``folder``, filtered to ``set_names`` if any are given."""
    scores = load_table(spark, folder, SCORE_LOG)
    return filter_by_sets(scores, *set_names) if set_names else scores


def filter_by_sets(scores: DataFrame, *set_names: str) -> DataFrame:
    """Return the rows whose ``set_name`` is in ``set_names``."""
    return scores.filter(f"{SET} IN ({', '.join(map(string_literal, set_names))})")

"""Load a stacked model from plain tables and score applicants without refitting.

Four tables store the threshold, features, category codes and tree nodes, and may contain any number
of models. Models saved by a training run are loaded into the same representation, so this module
supports both formats.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, transform

from riskloom.columns import FEATURES
from riskloom.functions.sql_text import array_of, double_literal, quoted
from riskloom.models.boosting import BASE_MODELS
from riskloom.models.scoring_model import ScoringModel
from riskloom.models.stacking import STACK
from riskloom.models.trees import Ensemble, Trees
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import (
    key_and_label_columns,
    pack_features,
    select_columns,
)
from riskloom.operators.score_tables import score_column
from riskloom.sources import schemas
from riskloom.sources.dataset import load_tables
from riskloom.workspace import map_concurrently, run_concurrently


@dataclass(frozen=True)
class SavedModel:
    """A saved stacked model. ``features`` holds its rows of the features table, in input order."""

    model_id: int
    threshold: float
    features: list[Row]
    categories: DataFrame
    boosters: dict[str, Ensemble]
    stack: Ensemble

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_id: int | None = None
    ) -> SavedModel:
        """Load a training run's model if present, else one from the tables (the latest by default).

        Raises FileNotFoundError or ValueError naming the first missing component.
        """
        if ScoringModel.is_saved(spark, path):
            return cls.from_tables(*ScoringModel.load_as_tables(spark, path), model_id)
        tables = load_tables(spark, path, schemas.SAVED_MODEL_TABLES)
        return cls.from_tables(tables, [model.name for model in BASE_MODELS], model_id)

    @classmethod
    def from_tables(
        cls,
        tables: Mapping[str, DataFrame],
        boosters: list[str],
        model_id: int | None = None,
    ) -> SavedModel:
        """Build a model from ``tables``. ``boosters`` names the meta-model's inputs, in order."""
        models, *details = (tables[spec.name] for spec in schemas.SAVED_MODEL_TABLES)
        candidates = (
            models if model_id is None else models.filter(col("model_id") == model_id)
        )
        model = candidates.orderBy(desc("model_id")).first()
        if model is None:
            raise ValueError(
                f"{schemas.SAVED_MODELS.name} has no model {model_id or ''}".strip()
            )
        features, categories, nodes = (
            t.filter(col("model_id") == model.model_id) for t in details
        )
        per_tree = nodes.groupBy("member_name", "tree_no").agg(
            count("*"), F.max("input_no")
        )
        features, trees = run_concurrently(
            nodes.sparkSession, features.collect, per_tree.collect
        )
        features.sort(key=lambda feature: feature.feature_no)

        max_input_idx = max(
            (idx for name, _, _, idx in trees if name != STACK), default=0
        )
        expected_indices = list(range(max(len(features), max_input_idx + 1, 1)))
        if [feature.feature_no for feature in features] != expected_indices:
            raise ValueError(
                f"{schemas.SAVED_FEATURES.name} lacks features of the model"
            )

        def load_ensemble(member: str) -> Ensemble:
            sizes = {
                tree_no: size for name, tree_no, size, _ in trees if name == member
            }
            if not sizes or sorted(sizes) != list(range(len(sizes))):
                raise ValueError(
                    f"{schemas.SAVED_TREE_NODES.name} lacks trees of member {member}"
                )
            return Ensemble(nodes.filter(col("member_name") == member), sizes)

        *members, stack = map_concurrently(
            nodes.sparkSession, load_ensemble, [*boosters, STACK]
        )
        boosters_by_name = dict(zip(boosters, members))
        return cls(
            model.model_id,
            model.threshold,
            features,
            categories,
            boosters_by_name,
            stack,
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in input order."""
        return [row.feature for row in self.features]

    @property
    def typical_inputs(self) -> np.ndarray:
        """The standardized fill values, i.e. the inputs when every feature is missing."""
        return np.array(
            [(f.fill_value - f.mean_value) / f.scale_value for f in self.features]
        )

    def require_features(self, columns: list[str]) -> None:
        """Raise ValueError if any of the model's features is missing from ``columns``."""
        if missing := [name for name in self.feature_names if name not in columns]:
            raise ValueError(
                f"The applications lack the model's features: {', '.join(missing)}"
            )

    def inputs(self, applicants: DataFrame) -> DataFrame:
        """Return the key, label (if present) and encoded, imputed, standardized ``features``."""
        names = self.feature_names
        dtypes = dict(applicants.dtypes)
        categorical = {
            r.feature for r in self.categories.select("feature").distinct().collect()
        }
        cols_to_encode = [
            name for name in names if name in categorical or dtypes[name] == "string"
        ]
        encoder = CategoryEncoder(
            cols_to_encode, self.categories.selectExpr("*", "0L AS n")
        )
        selected_df = select_columns(
            applicants, [*key_and_label_columns(applicants), *names]
        )
        fill, mean, scale = (
            array_of(double_literal(feature[field]) for feature in self.features)
            for field in ("fill_value", "mean_value", "scale_value")
        )
        z_scores = f"transform({FEATURES}, (x, i) -> (nvl(x, {fill}[i]) - {mean}[i]) / {scale}[i])"
        packed_df = pack_features(encoder.encode(selected_df, keep_nulls=True), names)
        return packed_df.withColumn(FEATURES, expr(z_scores))

    def score(self, inputs: DataFrame) -> DataFrame:
        """Add each booster's log odds and probability, ``p_stack`` and ``prediction``."""
        df = inputs
        for name, booster in self.boosters.items():
            df = booster.with_sum(df, FEATURES, log_odds_column(name), Trees.outputs)
        log_odds = {name: quoted(log_odds_column(name)) for name in self.boosters}
        return self.with_stack_scores(df, "_stack").selectExpr(
            *map(quoted, inputs.columns),
            *(f"{column}[0] AS {column}" for column in log_odds.values()),
            *(
                f"1 / (1 + exp(-{c}[0])) AS {quoted(score_column(n))}"
                for n, c in log_odds.items()
            ),
            f"_stack[0] AS {score_column(STACK)}",
            f"int(_stack[0] >= {double_literal(self.threshold)}) AS prediction",
        )

    def with_stack_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of meta-model probabilities, one per index of the log-odds arrays."""
        n_boosters = len(self.boosters)
        all_log_odds = (
            f"concat({', '.join(quoted(log_odds_column(n)) for n in self.boosters)})"
        )
        probabilities = expr(f"transform({all_log_odds}, odds -> 1 / (1 + exp(-odds)))")

        def predict(trees: Trees, base_scores: np.ndarray) -> np.ndarray:
            meta_features = base_scores.reshape(
                len(base_scores), n_boosters, -1
            ).swapaxes(1, 2)
            return trees.outputs(meta_features.reshape(-1, n_boosters))

        base_df = df.withColumn("_base", probabilities)
        summed_df = self.stack.with_sum(base_df, "_base", output_col, predict)
        means = transform(output_col, lambda total: total / self.stack.n_trees)
        return summed_df.withColumn(output_col, means).drop("_base")


def log_odds_column(booster: str) -> str:
    """Return the name of a booster's log-odds column."""
    return f"log_odds_{booster}"

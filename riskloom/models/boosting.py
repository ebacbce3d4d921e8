"""Gradient-boosted trees as Spark ML models, including the three base models used for stacking."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, product

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.columns import APPLICANT_ID, FEATURES, FOLD, TARGET
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.models.binning import FeatureBundles, binned_blocks, fit_edges
from riskloom.models.ensemble_export import as_log_odds_trees, as_spark_model
from riskloom.models.histogram_boosting import (
    MAX_ROWS,
    NO_FOLD,
    Fit,
    GrowthRules,
    grow_ensembles,
)
from riskloom.models.trees import (
    LEAF,
    leaf_indices,
    probability_changes,
    cumulative_tree_outputs,
)
from riskloom.models.vectors import (
    DEFAULT_FIT_LIMITS,
    VECTOR,
    FitLimits,
    build_training_vectors,
    with_feature_vector,
)
from riskloom.operators.splitting import (
    BALANCED_WEIGHTS,
    RATIO_WEIGHTS,
    class_counts,
    class_weight_column,
    class_weights,
    stratified_sample,
)
from riskloom.workspace import map_concurrently, get_shared_folder

AUC = "auc"
LOG_LOSS = "logloss"

SPLIT_GAIN = "gain"
SPLIT_COUNT = "splits"

_WEIGHT = "_weight"
_MAX_LEAF_FRACTION = 0.5
_MAX_ROWS_PER_TASK = 2_000_000
# Up to about this many rows, a task spends as long sending a fit's histograms as computing them.
_SMALL_TASK_ROWS = 250_000

_TREE_START = re.compile(r"^ +Tree \d+ ", re.MULTILINE)
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF = re.compile(r"Predict: (\S+)")
_NODE = re.compile(f"{_SPLIT.pattern}|{_LEAF.pattern}")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for one boosted model, including early stopping for cross-validation.

    A leaf needs at least ``min_leaf_rows`` rows and ``min_leaf_weight`` in total class weight.
    """

    name: str
    max_depth: int
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    row_share: float = 1.0
    feature_share: float = 1.0
    class_weighting: str = RATIO_WEIGHTS
    stopping_metric: str = AUC
    rounds: int = 200
    learning_rate: float = 0.05
    patience: int = 50
    max_bins: int = 32


SUBSAMPLED = BoostingSettings(
    "subsampled", max_depth=8, min_leaf_weight=2, row_share=0.8, feature_share=0.8
)
# Spark grows trees level by level, so depth 6 (64 leaves) is the deepest within a cap of 70 leaves.
BALANCED = BoostingSettings(
    "balanced",
    max_depth=6,
    min_leaf_rows=15,
    feature_share=0.8,
    class_weighting=BALANCED_WEIGHTS,
)
FULL = BoostingSettings("full", max_depth=8, stopping_metric=LOG_LOSS)

BASE_MODELS = (SUBSAMPLED, BALANCED, FULL)


class BoostedTrees:
    """A fitted gradient-boosted model that scores a ``features`` array column."""

    def __init__(self, model: GBTClassificationModel):
        self.model = model

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: BoostingSettings, seed: int = DEFAULT_SEED
    ) -> BoostedTrees:
        """Fit with logistic loss and class weights on the output of ``build_training_vectors``."""
        counts = class_counts(train_df)
        classifier = _classifier(settings, counts, seed)
        weight_col = class_weight_column(counts, settings.class_weighting)
        return cls(classifier.fit(train_df.withColumn(_WEIGHT, weight_col)))

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        return cls(GBTClassificationModel.load(path))

    def save(self, path: str) -> None:
        """Save the model in Spark ML format, overwriting any existing model at ``path``."""
        self.model.write().overwrite().save(path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as ``output_col``."""
        p_default = vector_to_array(col("probability"))[1].alias(output_col)
        return self.model.transform(with_feature_vector(df)).select(
            *df.columns, p_default
        )

    def with_staged_log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array with the log odds of default after each round, in a single pass."""
        return self.with_log_odds_of_leaves(
            self.with_leaves(df, output_col), output_col
        )

    def with_leaves(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of per-tree leaf indices, a compact encoding of the staged log odds."""
        return df.withColumn(output_col, leaf_indices(self._shared_trees, FEATURES))

    def with_log_odds_of_leaves(self, df: DataFrame, leaf_col: str) -> DataFrame:
        """Replace the leaf indices from :meth:`with_leaves` with the log odds after each round."""
        return df.withColumn(
            leaf_col, cumulative_tree_outputs(self._shared_trees, leaf_col)
        )

    def importances(self, measure: str = SPLIT_GAIN) -> list[float]:
        """Return normalized feature importances by split gain ('gain') or count ('splits')."""
        if measure == SPLIT_GAIN:
            return self.model.featureImportances.toArray().tolist()
        if measure == SPLIT_COUNT:
            total = sum(map(len, self._thresholds)) or 1
            return [len(splits) / total for splits in self._thresholds]
        raise ValueError(f"Unknown importance measure {measure!r}")

    def probability_changes(
        self, df: DataFrame, multipliers: Sequence[float]
    ) -> DataFrame:
        """Measure how scaling each feature changes the predicted probability.

        Returns partial sums of the absolute ``change`` by feature ``position`` and ``multiplier``.
        """
        return probability_changes(df.select(FEATURES), self._shared_trees, multipliers)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        """Broadcast ``Trees`` arrays. Outputs are doubled, as Spark's sum to half the log odds."""
        roots, inputs, values, children = [], [], [], []
        for weight, text in zip(self.model.treeWeights, self._tree_texts):
            roots.append(len(inputs))
            pending_children = []
            for node, (feature, threshold, output) in enumerate(
                _NODE.findall(text), len(inputs)
            ):
                if pending_children:
                    parent, side = pending_children.pop()
                    children[parent][side] = node
                if feature:
                    pending_children += [(node, 1), (node, 0)]
                inputs.append(int(feature) if feature else LEAF)
                values.append(
                    float(threshold) if feature else 2 * weight * float(output)
                )
                children.append([node, node])
        arrays = tuple(map(np.array, (roots, inputs, values, children)))
        return SparkSession.active().sparkContext.broadcast(arrays)

    @cached_property
    def _thresholds(self) -> list[list[float]]:
        """All split thresholds, grouped by feature."""
        thresholds = [[] for _ in range(self.model.numFeatures)]
        for feature, threshold in _SPLIT.findall("".join(self._tree_texts)):
            thresholds[int(feature)].append(float(threshold))
        return thresholds

    @cached_property
    def _tree_texts(self) -> list[str]:
        """Each tree's debug string, with nodes in pre-order. PySpark exposes nodes only as text."""
        text = self.model.toDebugString
        trees = _TREE_START.split(text)[1:]
        n_nodes = len(_SPLIT.findall(text)) + len(_LEAF.findall(text))
        if (len(trees), n_nodes) != (self.model.getNumTrees, self.model.totalNumNodes):
            raise RuntimeError(
                "This version of Spark describes its trees in an unknown form"
            )
        return trees


class _FoldTrees(BoostedTrees):
    """A cross-validation fold's model, trained by histogram boosting.

    Validation uses the tree arrays directly, so the Spark ML model is built lazily.
    """

    def __init__(self, spark: SparkSession, classifier: GBTClassifier, ensemble: tuple):
        self._spark = spark
        self._classifier = classifier
        self._ensemble = ensemble

    @cached_property
    def model(self) -> GBTClassificationModel:
        return as_spark_model(self._spark, self._classifier, *self._ensemble)

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(
            tuple(as_log_odds_trees(*self._ensemble))
        )


def fit_boosted_models(
    df: DataFrame,
    models: Sequence[BoostingSettings] = BASE_MODELS,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (APPLICANT_ID,),
    limits: FitLimits = DEFAULT_FIT_LIMITS,
) -> dict[str, BoostedTrees]:
    """Fit all ``models`` concurrently on the same data, without early stopping."""
    fitted = fit_fold_models(df, models, [None], seed, keys, limits)
    return {settings.name: fitted[settings, None] for settings in models}


def fit_fold_models(
    df: DataFrame,
    models: Sequence[BoostingSettings],
    holdout_folds: Sequence[int | None],
    seed: int,
    keys: Sequence[str],
    limits: FitLimits,
) -> dict[tuple[BoostingSettings, int | None], BoostedTrees]:
    """Fit each model once per holdout fold, excluding that ``fold_no``. None trains on all folds.

    Data that fits in one task is trained with Spark ML. Larger data uses histogram boosting,
    because Spark ML would shuffle every task's statistics for every node.
    """
    spark, counts = df.sparkSession, class_counts(df)
    n = min(sum(counts.values()), limits.max_fit_rows or math.inf)
    fold_col = lit(0) if set(holdout_folds) == {None} else col(FOLD)
    fit_specs = list(product(models, holdout_folds))
    if n <= limits.rows_per_task:
        vectors_df = build_training_vectors(df, keys, n, limits.rows_per_task, seed)

        def fit(spec: tuple[BoostingSettings, int | None]) -> BoostedTrees:
            return BoostedTrees.fit(
                vectors_df.filter(~fold_col.eqNullSafe(spec[1])), spec[0], seed
            )

        return dict(
            zip(
                fit_specs,
                map_concurrently(spark, fit, fit_specs, limits.concurrent_fits),
            )
        )

    if n > MAX_ROWS:
        raise ValueError(
            f"A boosted model can learn from at most {MAX_ROWS} rows, got {n}"
        )
    get_shared_folder(spark)
    df = stratified_sample(df, counts, n, seed, keys)
    fold_counts = (
        df.groupBy(fold_col.cast("long"), col(TARGET).cast("int")).count().collect()
    )
    # Concurrent fits interleave their tasks, so each needs only a fraction of the cores.
    concurrency = min(len(models), limits.concurrent_fits)
    cores = 2 * spark.sparkContext.defaultParallelism / (concurrency + 1)
    n_tasks = math.ceil(
        min(n / limits.rows_per_task, max(cores, n / _MAX_ROWS_PER_TASK))
    )
    n_groups = _count_task_groups(n, n_tasks, len(holdout_folds))
    n_partitions = n_tasks // n_groups
    edges = {
        bins: fit_edges(df, n, keys, bins, seed)
        for bins in {m.max_bins for m in models}
    }
    blocks = {
        bins: binned_blocks(df, edges[bins], fold_col, keys, seed, n_partitions)
        for bins in edges
    }

    def get_train_counts(holdout_fold: int | None) -> dict[int, int]:
        sizes = [
            (label, size) for fold, label, size in fold_counts if fold != holdout_fold
        ]
        return {
            target: sum(size for label, size in sizes if label == target)
            for target in (0, 1)
        }

    def fit_folds(settings: BoostingSettings) -> list[BoostedTrees]:
        bins = settings.max_bins
        train_counts = {k: get_train_counts(k) for k in holdout_folds}
        return _fit_from_histograms(
            spark, blocks[bins], edges[bins], settings, train_counts, seed, n_groups
        )

    fitted = map_concurrently(spark, fit_folds, models, limits.concurrent_fits)
    return dict(zip(fit_specs, chain.from_iterable(fitted)))


def _count_task_groups(n_rows: int, n_tasks: int, n_fits: int) -> int:
    """Choose the number of task groups, so that each task aggregates more rows for fewer fits.

    A task's histogram size per fit does not depend on its row count. Tasks are split only into
    groups of two or more.
    """
    max_groups = max(min(n_fits, n_tasks // 2, n_tasks * _SMALL_TASK_ROWS // n_rows), 1)
    return math.ceil(n_fits / math.ceil(n_fits / max_groups))


def _fit_from_histograms(
    spark: SparkSession,
    blocks: RDD,
    edges: Sequence[np.ndarray],
    settings: BoostingSettings,
    counts_by_left_out: Mapping[int | None, Mapping[int, int]],
    seed: int,
    teams: int,
) -> list[BoostedTrees]:
    classifiers, fits = [], []
    for holdout_fold, counts in counts_by_left_out.items():
        classifiers.append(_classifier(settings, counts, seed))
        weight_by_label = class_weights(counts, settings.class_weighting)
        weights = (weight_by_label.get(0, 1.0), weight_by_label.get(1, 1.0))
        total_weight = weights[0] * counts[0] + weights[1] * counts[1]
        min_weight = classifiers[-1].getMinWeightFractionPerNode() * total_weight
        fits.append(
            Fit(NO_FOLD if holdout_fold is None else holdout_fold, weights, min_weight)
        )
    tree_weights = [1.0] + [settings.learning_rate] * (settings.rounds - 1)
    fractions = (settings.row_share, settings.feature_share)
    rules = GrowthRules(
        tree_weights, settings.max_depth, settings.min_leaf_rows, *fractions, seed
    )
    ensembles = grow_ensembles(blocks, FeatureBundles.of(edges), rules, fits, teams)

    def build_model(
        holdout_fold: int | None, classifier: GBTClassifier, *result
    ) -> BoostedTrees:
        ensemble = (*result, tree_weights, edges)
        if holdout_fold is None:
            return BoostedTrees(as_spark_model(spark, classifier, *ensemble))
        return _FoldTrees(spark, classifier, ensemble)

    return list(map(build_model, counts_by_left_out, classifiers, fits, ensembles))


def _classifier(
    settings: BoostingSettings, counts: Mapping[int, int], seed: int
) -> GBTClassifier:
    weights = class_weights(counts, settings.class_weighting)
    total_weight = sum(weight * counts[label] for label, weight in weights.items())
    min_leaf_fraction = min(
        settings.min_leaf_weight / (total_weight or 1), _MAX_LEAF_FRACTION
    )
    return GBTClassifier(
        featuresCol=VECTOR,
        labelCol=TARGET,
        weightCol=_WEIGHT,
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        # The tolerance stops rounding errors from rejecting a leaf at exactly the minimum weight.
        minWeightFractionPerNode=min_leaf_fraction * (1 - 1e-9),
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.max_bins,
        seed=seed,
    )

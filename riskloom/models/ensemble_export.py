"""Convert trees trained on binned data to Spark ML models via Spark's persistence format."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.param import Params
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.histogram_boosting import Fit
from riskloom.models.trees import LEAF, Trees
from riskloom.sources.sinks import create_parameter_df
from riskloom.workspace import make_unique_path

# Sums of squares are not needed to compute gain, so they and the impurities are written as NaN.
_NODE_DATA = """struct(
    int(id) AS id, prediction, double('nan') AS impurity,
    array(weight, weight * prediction, double('nan')) AS impurityStats,
    size AS rawCount, IF(child > 0, gain, -1D) AS gain,
    IF(child > 0, child, -1) AS leftChild, IF(child > 0, child + 1, -1) AS rightChild,
    struct(
        IF(child > 0, feature, -1) AS featureIndex,
        IF(child > 0, array(threshold), array()) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def as_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    fit: Fit,
    trees: Sequence[np.ndarray],
    tree_weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Build a Spark ML model from a ``grow_ensembles`` ensemble and the classifier's params."""
    nodes = np.concatenate(trees)
    tree_sizes = [len(tree) for tree in trees]
    row_counts, weights, predictions = fit.summary(nodes["sums"].T)
    columns = {
        "tree": np.repeat(np.arange(len(trees)), tree_sizes),
        "id": np.concatenate([np.arange(size) for size in tree_sizes]),
        "prediction": predictions,
        "weight": weights,
        "size": row_counts,
        "gain": nodes["gain"].copy(),
        "child": nodes["left"].copy(),
        "feature": nodes["feature"].copy(),
        "threshold": _thresholds(nodes, edges),
    }
    df = spark.createDataFrame(pa.table(columns))
    model_class = "classification.GBTClassificationModel"
    return GBTClassificationModel.load(
        _write(df, model_class, classifier, tree_weights, len(edges))
    )


def as_log_odds_trees(
    fit: Fit,
    trees: Sequence[np.ndarray],
    tree_weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> Trees:
    """Convert an ensemble to ``Trees`` arrays whose outputs sum to the log odds.

    A leaf's child indices point to the leaf itself.
    """
    nodes = np.concatenate(trees)
    tree_sizes = [len(tree) for tree in trees]
    roots = np.cumsum([0, *tree_sizes[:-1]])
    is_split = nodes["left"] > 0
    outputs = 2 * np.repeat(tree_weights, tree_sizes) * fit.summary(nodes["sums"].T)[2]
    left = np.where(
        is_split, roots.repeat(tree_sizes) + nodes["left"], np.arange(len(nodes))
    )
    return Trees(
        roots=roots,
        inputs=np.where(is_split, nodes["feature"], LEAF).astype(np.intp),
        values=np.where(is_split, _thresholds(nodes, edges), outputs),
        children=np.column_stack([left, left + is_split]),
    )


def as_spark_forest(
    regressor: RandomForestRegressor, nodes: DataFrame, n_features: int
) -> RandomForestRegressionModel:
    """Build a Spark ML model from ``grow_forest`` nodes and the regressor's params."""
    model_class = "regression.RandomForestRegressionModel"
    tree_weights = [1.0] * regressor.getNumTrees()
    return RandomForestRegressionModel.load(
        _write(nodes, model_class, regressor, tree_weights, n_features)
    )


def _thresholds(nodes: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    edge_offsets = np.cumsum([0, *map(len, edges)])
    return np.concatenate([*edges, [0.0]])[
        edge_offsets[nodes["feature"]] + nodes["bin"]
    ]


def _write(
    nodes: DataFrame,
    model_class: str,
    estimator: Params,
    tree_weights: Sequence[float],
    n_features: int,
) -> str:
    """Write an ensemble to a new directory in Spark ML format and return its path."""
    spark = nodes.sparkSession

    def build_metadata(name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{name}",
            "timestamp": 0,
            "sparkVersion": version,
        }
        return json.dumps(
            header | {"uid": uid, "paramMap": params, "defaultParamMap": {}} | extra
        )

    path = make_unique_path(spark, "trees")
    version = spark.version
    tree_metadata = [
        (
            i,
            build_metadata("regression.DecisionTreeRegressionModel", f"dtr_{i}", {}),
            float(weight),
        )
        for i, weight in enumerate(tree_weights)
    ]
    model_metadata = build_metadata(
        model_class,
        estimator.uid,
        {param.name: value for param, value in estimator.extractParamMap().items()},
        numFeatures=n_features,
        numTrees=len(tree_weights),
    )
    nodes.selectExpr("int(tree) AS treeID", _NODE_DATA).write.parquet(f"{path}/data")
    tree_metadata_df = create_parameter_df(
        spark, tree_metadata, "_1 int, _2 string, _3 double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
    create_parameter_df(spark, [[model_metadata]], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    return path

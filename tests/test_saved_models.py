"""Tests for saved-model scoring and explanations against row-by-row tree traversal."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.models import trees
from riskloom.plans import decisions, features
from tests.comparison import assert_same_rows

BOOSTERS = ["subsampled", "balanced", "full"]
N_TREES = 12


class ReferenceModel:
    """Reference scorer that loads the latest saved model and traverses its trees row by row."""

    def __init__(self, folder):
        models = pd.read_parquet(folder / "saved_models.parquet")
        self.model_id, self.threshold = max(zip(models.model_id, models.threshold))
        feature_metadata, categories, nodes = (
            pd.read_parquet(folder / f"saved_{name}.parquet").query(
                f"model_id == {self.model_id}"
            )
            for name in ("features", "categories", "tree_nodes")
        )
        self.features = list(feature_metadata.sort_values("feature_no").itertuples())
        self.codes = {
            f: dict(zip(c.category, c.code)) for f, c in categories.groupby("feature")
        }
        self.trees = {
            member: [
                list(t.sort_values("node_no").itertuples())
                for _, t in member_nodes.groupby("tree_no")
            ]
            for member, member_nodes in nodes.groupby("member_name")
        }

    def inputs(self, row):
        def impute_and_encode(feature):
            value = row.get(feature.feature)
            codes = self.codes.get(feature.feature, {})
            if pd.isna(value):
                return feature.fill_value
            return codes.get(value, len(codes)) if isinstance(value, str) else value

        return [
            (impute_and_encode(f) - f.mean_value) / f.scale_value for f in self.features
        ]

    def path(self, tree, inputs):
        nodes = [tree[0]]
        while (node := nodes[-1]).input_no != -1:
            goes_left = inputs[node.input_no] <= node.split_value
            nodes.append(tree[node.left_node if goes_left else node.right_node])
        return nodes

    def probabilities(self, inputs):
        def get_leaf_values(member, vector):
            return [
                self.path(tree, vector)[-1].leaf_value for tree in self.trees[member]
            ]

        base_probs = [
            1 / (1 + math.exp(-sum(get_leaf_values(member, inputs))))
            for member in BOOSTERS
        ]
        return [*base_probs, float(np.mean(get_leaf_values("stack", base_probs)))]


@pytest.fixture(scope="module")
def folder(small_dir, awkward_dir, tmp_path_factory):
    """Copy the edge-case dataset and add sample models with fewer trees and an adjusted threshold."""
    input_dir = tmp_path_factory.mktemp("saved") / "in"
    shutil.copytree(awkward_dir, input_dir)
    transforms = {
        "saved_models": lambda models: models.assign(threshold=0.3),
        "saved_features": lambda features: features,
        "saved_categories": lambda categories: categories,
        "saved_tree_nodes": lambda nodes: nodes[nodes.tree_no < N_TREES],
    }
    for name, transform in transforms.items():
        table = transform(pd.read_parquet(f"{small_dir}/{name}.parquet"))
        table.to_parquet(input_dir / f"{name}.parquet", index=False)
    return input_dir


@pytest.fixture(scope="module")
def model(folder):
    return ReferenceModel(folder)


@pytest.fixture(scope="module")
def inputs(spark, folder, model):
    """Return preprocessed feature vectors keyed by source and applicant ID."""
    features.applicant_feature_table(spark, folder, folder.parent)
    return {
        source: {
            row["sk_id_curr"]: model.inputs(row)
            for row in pd.read_parquet(folder.parent / source).to_dict("records")
        }
        for source in ("train", "test")
    }


@pytest.fixture(params=[trees.NODES_PER_BLOCK, 200], ids=["whole", "in blocks"])
def any_block_size(request, monkeypatch):
    monkeypatch.setattr(trees, "NODES_PER_BLOCK", request.param)


def test_scores_decisions_ratings_and_pricing_match_reference(
    spark, folder, model, inputs, tmp_path
):
    policy_args = ["--rating-cuts", "0.2", "0.3", "0.4", "0.5", "--amount", "10"]
    dir_args = ["--input-dir", str(folder), "--output-dir", str(tmp_path)]
    assert cli.main(["score_applications", *dir_args, *policy_args]) == 0
    expected = []
    for applicant_id, vector in inputs["test"].items():
        *base_probs, p = model.probabilities(vector)
        rating = "ABCDE"[sum(p >= cutoff for cutoff in (0.2, 0.3, 0.4, 0.5))]
        decision_fields = (p >= model.threshold, rating, 1 - 6 * p)
        expected.append(
            (applicant_id, model.model_id, *base_probs, p, *decision_fields)
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores"), expected)


def test_decline_reasons_match_brute_force_feature_ablation(
    spark, folder, model, inputs, any_block_size
):
    baseline, expected = model.inputs({}), []
    for applicant_id, vector in inputs["test"].items():
        if (p := model.probabilities(vector)[-1]) >= model.threshold:
            ablated_vectors = [
                vector[:i] + [baseline[i]] + vector[i + 1 :] for i in range(len(vector))
            ]
            scores = [
                (round(model.probabilities(v)[-1], 13), i)
                for i, v in enumerate(ablated_vectors)
            ]
            expected += [
                (applicant_id, rank, model.features[i].feature, p, p_ablated)
                for rank, (p_ablated, i) in enumerate(sorted(scores)[:4], 1)
                if p - p_ablated > 1e-9
            ]
    assert len(expected) > 20
    assert_same_rows(decisions.decline_reasons(spark, folder), expected)


def test_prediction_change_importance_matches_reference(
    spark, folder, model, inputs, any_block_size, tmp_path
):
    expected = []
    for member in BOOSTERS:
        changes = np.zeros(len(model.features))
        for tree in model.trees[member]:
            outputs_by_node = [[] for _ in tree]
            for vector in inputs["train"].values():
                for node in (path := model.path(tree, vector)):
                    outputs_by_node[node.node_no].append(path[-1].leaf_value)
            for split in (node for node in tree if node.input_no != -1):
                if (left := outputs_by_node[split.left_node]) and (
                    right := outputs_by_node[split.right_node]
                ):
                    weight = len(left) * len(right) / len(left + right)
                    changes[split.input_no] += (
                        np.mean(left) - np.mean(right)
                    ) ** 2 * weight
        for feature, change in zip(model.features, changes):
            expected.append((member, feature.feature, change, change / changes.sum()))
    importances_df = decisions.prediction_change_importance(
        spark, folder, output_dir=tmp_path
    )
    assert_same_rows(importances_df, expected)
    assert len(pd.read_parquet(tmp_path / "top_features")) == 30


@pytest.mark.parametrize(
    "table, spoil, complaint",
    [
        ("saved_categories", None, "saved_categories is absent"),
        ("bureau", None, "bureau is absent"),
        ("saved_models", lambda df: df[:0], "saved_models has no model"),
        ("saved_features", lambda df: df[df.feature_no != 3], "lacks features"),
        ("saved_tree_nodes", lambda df: df[df.member_name != "full"], "member full"),
        ("application_test", lambda df: df.iloc[:, :10], "lack the model's features"),
    ],
)
def test_missing_or_incomplete_input_fails_before_writing(
    spark, folder, tmp_path, table, spoil, complaint
):
    file_name = f"{table}.parquet"
    shutil.copytree(folder, tmp_path / "in", ignore=shutil.ignore_patterns(file_name))
    if spoil:
        spoil(pd.read_parquet(folder / file_name)).to_parquet(
            tmp_path / "in" / file_name, index=False
        )
    with pytest.raises((FileNotFoundError, ValueError), match=complaint):
        decisions.score_applications(
            spark, tmp_path / "in", output_dir=tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()

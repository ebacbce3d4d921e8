"""Tests for feature selection by mutual information."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from riskloom.plans.preparation import (
    application_mutual_information,
    select_best_features,
)


def test_train_and_test_contain_only_selected_features(spark, awkward_dir, tmp_path):
    report = (
        select_best_features(spark, awkward_dir, tmp_path)
        .toPandas()
        .sort_values("position")
    )
    selected_features = report.feature[report.selected].tolist()
    assert (len(report), len(selected_features)) == (120, 100)
    assert report.mi[report.selected].min() >= report.mi[~report.selected].max()
    assert spark.read.parquet(f"{tmp_path}/train").columns == [
        "sk_id_curr",
        "target",
        *selected_features,
    ]
    assert spark.read.parquet(f"{tmp_path}/test").columns == [
        "sk_id_curr",
        *selected_features,
    ]
    assert set(pd.read_parquet(tmp_path / "selected_features").feature) == set(
        selected_features
    )

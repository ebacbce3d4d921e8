"""Fast-training boosted model configurations and a reference AUC implementation for tests."""

from dataclasses import replace

import pandas as pd

from riskloom.models.boosting import BASE_MODELS

QUICK_MODELS = tuple(
    replace(model, rounds=6, max_depth=3, learning_rate=0.3, patience=2)
    for model in BASE_MODELS
)


def auc(target: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing all (default, repaid) score pairs, counting ties as half."""
    score_diffs = (
        scores[target == 1].to_numpy()[:, None] - scores[target == 0].to_numpy()
    )
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()

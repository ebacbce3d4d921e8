"""A logistic scorecard with manually specified coefficients over standardized features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.columns import FEATURES
from riskloom.functions.sql_text import double_literal


@dataclass(frozen=True)
class Scorecard:
    """A logistic scorecard in which more points mean lower risk.

    The probability of default is p = 1 / (1 + exp(base_points + sum(points * z-score))).
    ``features`` names the elements of the input ``features`` array, in order.
    """

    features: Sequence[str]
    base_points: float
    points: Mapping[str, float]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as ``output_col``."""
        terms = [double_literal(self.base_points)] + [
            f"{double_literal(points)} * {FEATURES}[{self.features.index(feature)}]"
            for feature, points in self.points.items()
        ]
        return df.withColumn(output_col, expr(f"1 / (1 + exp({' + '.join(terms)}))"))

    def may_react(
        self, position: Column, old_value: Column, new_value: Column
    ) -> Column:
        """Return a boolean column that is true if the scorecard uses the feature at ``position``."""
        return position.isin([self.features.index(feature) for feature in self.points])

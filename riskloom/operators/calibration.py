"""Isotonic calibration: the best-fitting non-decreasing mapping from scores to default rates.

The pool adjacent violators algorithm (PAVA) merges adjacent scores with non-increasing default
rates into one step. The merge order does not affect the result, so each range bucket of distinct
scores is pooled independently, and the resulting steps are then pooled again. Step rates are
distinct fractions, so n rows produce at most about n**(2/3) steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.columns import MODEL, SCORE
from riskloom.functions.missing import nan_to_null
from riskloom.operators.evaluation import score_counts
from riskloom.operators.lookup import join_lookup
from riskloom.operators.ordering import RANGE_BUCKET, with_range_buckets
from riskloom.sources.sinks import write_table
from riskloom.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

CALIBRATED = "p_calibrated"
SLICES_PER_MERGE = 64

# Number of range join bins. A score is compared only with the few steps that overlap its bin.
_CELLS = 4096


@dataclass(frozen=True)
class Calibration:
    """Calibration steps per model, spanning ``low`` to ``high`` with ``defaults`` in ``n`` rows."""

    steps: DataFrame

    @classmethod
    def fit(cls, scores: DataFrame) -> Calibration:
        """Fit a calibration for each model, using rows that have both a label and a score."""
        points = score_counts(scores).selectExpr(
            MODEL,
            f"{SCORE} AS low",
            f"{SCORE} AS high",
            "defaults",
            "defaults + repaid AS n",
        )
        steps = with_range_buckets(points, [MODEL, "low"])
        max_bucket = steps.agg(F.max(RANGE_BUCKET)).first()[0]
        while True:
            steps = steps.groupBy(MODEL, RANGE_BUCKET).applyInArrow(
                _pool_adjacent_violators, steps.schema
            )
            if not max_bucket:
                return cls(materialize(steps.drop(RANGE_BUCKET)))
            steps = steps.withColumn(
                RANGE_BUCKET, expr(f"int({RANGE_BUCKET} DIV {SLICES_PER_MERGE})")
            )
            max_bucket //= SLICES_PER_MERGE

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        """Load a calibration written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the steps to ``path``, overwriting existing data."""
        write_table(self.steps, path)

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add ``p_calibrated``, interpolating linearly between steps and clamping at both ends.

        The result is null where the score is missing or the model has no calibration.
        """
        window_sql = f"OVER (PARTITION BY {MODEL} ORDER BY low)"
        segments = self.steps.selectExpr(
            MODEL,
            f"IF(lag(low) {window_sql} IS NULL, double('-inf'), low) AS start",
            f"lead(low) {window_sql} AS end",
            "high",
            "defaults / n AS rate",
            f"lead(defaults / n) {window_sql} AS next_rate",
        )
        bins_sql = f"explode(sequence({_cell('start')}, {_cell('coalesce(end, 1D)')})) AS _cell"
        segments_by_bin = (
            segments.selectExpr("*", bins_sql)
            .groupBy(MODEL, "_cell")
            .agg(
                expr(
                    "collect_list(struct(start, end, high, rate, next_rate)) AS _segments"
                )
            )
        )
        match_sql = f"filter(_segments, s -> s.start <= {SCORE} AND coalesce({SCORE} < s.end, true))"
        interpolation_sql = (
            f"s.rate + (s.next_rate - s.rate) * (({SCORE} - s.high) / (s.end - s.high))"
        )
        rate_sql = f"IF({SCORE} <= s.high OR s.end IS NULL, s.rate, least({interpolation_sql}, s.next_rate))"
        binned_scores = nan_to_null(scores).selectExpr("*", f"{_cell(SCORE)} AS _cell")
        return join_lookup(
            binned_scores, segments_by_bin, [MODEL, "_cell"], "left"
        ).selectExpr(
            *scores.columns,
            f"get(transform({match_sql}, s -> {rate_sql}), 0) AS {CALIBRATED}",
        )


def _cell(score: str) -> str:
    return f"int(least(greatest({score}, 0D), 1D) * {_CELLS})"


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    steps = steps.sort_by("low")
    defaults = steps["defaults"].to_numpy()
    n = steps["n"].to_numpy()
    first_indices = np.arange(len(steps))
    while not (is_increasing := np.diff(defaults / n, prepend=-1) > 0).all():
        starts = np.flatnonzero(is_increasing)
        first_indices, defaults, n = first_indices[starts], *np.add.reduceat(
            [defaults, n], starts, axis=1
        )
    pooled = dict(zip(steps.column_names, steps.take(first_indices).columns))
    upper_bounds = steps["high"].take(np.append(first_indices[1:], len(steps)) - 1)
    return pa.table(pooled | {"high": upper_bounds, "defaults": defaults, "n": n})

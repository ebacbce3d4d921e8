"""AUC and threshold estimates with guaranteed error bounds, using quantile sketches to avoid a sort.

Sketches adapt to skewed score distributions and preserve ties. Only a bounded summary per task
and model is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from riskloom.columns import MODEL, SCORE, TARGET
from riskloom.functions.sql_text import array_of, double_literal
from riskloom.operators.evaluation import F1, ROC_AUC, filter_labelled_scores
from riskloom.operators.lookup import join_lookup

QUANTILE_BITS = 10
QUANTILES = 2**QUANTILE_BITS
SKETCH_ACCURACY = 10_000


def approximate_auc(scores: DataFrame) -> DataFrame:
    """Compute exact class counts and ``approx_auc`` for each model in a single pass.

    Each class is approximated by ``QUANTILES`` equally weighted scores. This shifts its CDF by at
    most 1 / (2 * QUANTILES) + 1 / SKETCH_ACCURACY, so the AUC error is bounded by the sum over
    both classes, which is 0.0012.
    """
    midpoints = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    class_quantiles = (
        filter_labelled_scores(scores)
        .groupBy(MODEL, TARGET)
        .agg(
            expr("count(*) AS n"),
            expr(f"{_approx_percentile_sql(midpoints)} AS quantiles"),
        )
        .repartition(MODEL)
        .selectExpr(MODEL, TARGET, "n", "explode(quantiles) AS threshold")
    )
    counts = class_quantiles.groupBy(MODEL, "threshold").agg(
        *_class_counts(),
        expr(f"max(IF({TARGET} = 1, n, 0)) AS n_defaults"),
        expr(f"max(IF({TARGET} = 0, n, 0)) AS n_repaid"),
    )
    return (
        _with_tp_fp_counts(counts)
        .groupBy(MODEL)
        .agg(
            expr("max(n_defaults) AS n_defaults"),
            expr("max(n_repaid) AS n_repaid"),
            expr(f"{ROC_AUC} AS approx_auc"),
        )
    )


def approximate_best_threshold(scores: DataFrame) -> DataFrame:
    """Find a ``threshold`` per model with F1 within 0.0024 of the optimum, and its exact counts.

    The candidates are score quantiles of the positive class (defaults). The next candidate above
    the optimal threshold adds no false positives and reduces recall by at most 1 / QUANTILES +
    2 / SKETCH_ACCURACY, which reduces F1 by at most twice that amount.
    """
    labelled = filter_labelled_scores(scores).select(MODEL, TARGET, SCORE)
    probabilities = [i / (QUANTILES - 1) for i in range(1, QUANTILES)]
    candidates = (
        labelled.filter(f"{TARGET} = 1")
        .groupBy(MODEL)
        .agg(
            expr(
                f"array_prepend({_approx_percentile_sql(probabilities)}, 0D) AS candidates"
            )
        )
    )
    bucketed = join_lookup(labelled, candidates, [MODEL], "left").withColumn(
        "place", lit(0)
    )
    for bit in reversed(range(QUANTILE_BITS)):
        # One step of a binary search for the highest candidate at or below the score.
        next_index = f"place + {1 << bit}"
        index_expr = expr(
            f"IF(candidates[{next_index}] <= {SCORE}, {next_index}, place)"
        )
        bucketed = bucketed.withColumn("place", index_expr)
    counts = bucketed.groupBy(
        MODEL, expr("coalesce(candidates[place], 0D) AS threshold")
    ).agg(*_class_counts())
    best = (
        _with_tp_fp_counts(counts)
        .withColumn("n_defaults", F.sum("defaults").over(Window.partitionBy(MODEL)))
        .selectExpr("*", f"{F1} AS f1")
        .groupBy(MODEL)
        .agg(
            expr("sum(defaults + repaid) AS n"),
            expr("sum(defaults) AS n_defaults"),
            expr(
                "max_by(struct(threshold, tp, fp, f1), struct(f1, -threshold)) AS best"
            ),
        )
    )
    return best.select(MODEL, "n", "n_defaults", "best.*")


def _approx_percentile_sql(probabilities: list[float]) -> str:
    probabilities_sql = array_of(map(double_literal, probabilities))
    return f"percentile_approx({SCORE}, {probabilities_sql}, {SKETCH_ACCURACY})"


def _class_counts() -> list[Column]:
    return [
        expr(f"count_if({TARGET} = 1) AS defaults"),
        expr(f"count_if({TARGET} = 0) AS repaid"),
    ]


def _with_tp_fp_counts(counts: DataFrame) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` counts.

    One window partition per model is safe, as each has at most 2 * QUANTILES rows.
    """
    at_or_above = Window.partitionBy(MODEL).orderBy(desc("threshold"))
    return counts.withColumns(
        {
            "tp": F.sum("defaults").over(at_or_above),
            "fp": F.sum("repaid").over(at_or_above),
        }
    )

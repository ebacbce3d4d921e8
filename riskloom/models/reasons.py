"""Explain a saved model with global feature importances and per-applicant decline reasons."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.columns import APPLICANT_ID, FEATURES
from riskloom.functions.sql_text import array_of, quoted, string_literal
from riskloom.models.saved_model import SavedModel, log_odds_column
from riskloom.models.trees import Trees
from riskloom.sources.sinks import create_parameter_df
from riskloom.workspace import map_concurrently, materialize

MAX_REASONS = 4
# Probabilities within TIE_TOLERANCE are tied. A decrease must exceed MIN_EFFECT to count.
TIE_TOLERANCE = 1e-12
MIN_EFFECT = 1e-9


def top_reasons(
    model: SavedModel, inputs: DataFrame, n: int = MAX_REASONS
) -> DataFrame:
    """Return up to ``n`` features that raise ``p_stack`` the most for each predicted default.

    ``p_typical`` is the probability with only that feature replaced by its fill value. Ties are
    broken by feature order. All perturbations of an applicant are scored within the same task.
    """
    df = materialize(model.score(inputs)).filter("prediction = 1")
    compute_changes = partial(Trees.output_changes, replacements=model.typical_inputs)
    for name, booster in model.boosters.items():
        column = log_odds_column(name)
        perturbed = expr(f"transform(_changes, change -> {quoted(column)} + change)")
        df = booster.with_sum(df, FEATURES, "_changes", compute_changes).withColumn(
            column, perturbed
        )

    reasons = f"""filter(
        transform(variants, (p, place) -> struct(place, p)), v -> p_stack - v.p > {MIN_EFFECT}D)"""
    remaining = "array_except(reasons, picked)"
    next_reason = f"""transform(array(array_min({remaining}.p)),
        lowest -> slice(filter({remaining}, v -> v.p - lowest <= {TIE_TOLERANCE}D), 1, 1))[0]"""
    ranked = f"""aggregate(
        sequence(1, {n}), slice(reasons, 1, 0), (picked, i) -> picked || {next_reason})"""
    feature_names = array_of(map(string_literal, model.feature_names))
    return (
        model.with_stack_scores(df, "variants")
        .selectExpr(APPLICANT_ID, "p_stack", f"{reasons} AS reasons")
        .selectExpr(
            APPLICANT_ID, "p_stack", f"posexplode({ranked}) AS (earlier, reason)"
        )
        .selectExpr(
            APPLICANT_ID,
            "earlier + 1 AS reason_rank",
            f"{feature_names}[reason.place] AS feature",
            "p_stack",
            "reason.p AS p_typical",
        )
    )


def prediction_changes(model: SavedModel, inputs: DataFrame) -> DataFrame:
    """Compute how much each feature's splits change each booster's predictions for ``inputs``.

    ``importance`` is the feature's fraction of the booster's total change, or 0 if the total is 0.
    """
    spark = inputs.sparkSession
    feature_names = model.feature_names
    booster_changes = map_concurrently(
        spark,
        lambda booster: booster.prediction_changes(
            inputs, FEATURES, len(feature_names)
        ),
        model.boosters.values(),
    )
    rows = (
        (booster_name, feature, change, change / (changes.sum() or 1))
        for booster_name, changes in zip(model.boosters, booster_changes)
        for feature, change in zip(feature_names, changes)
    )
    schema = "member_name string, feature string, prediction_change double, importance double"
    return create_parameter_df(spark, rows, schema)

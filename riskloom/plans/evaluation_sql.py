"""DuckDB reference queries for the evaluation jobs, over a view named ``score_log``."""

from riskloom.plans.features_sql import number

SCORE_OR_NULL = number("p")
LABELLED_SCORES = f"""(
    SELECT * FROM score_log WHERE target IS NOT NULL AND {SCORE_OR_NULL} IS NOT NULL)"""
HOLDOUT_SCORES = f"(SELECT * FROM {LABELLED_SCORES} WHERE set_name = 'holdout')"

PRECISION_RECALL_CURVE = f"""
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS "precision",
    if(n_defaults = 0, 0, tp / n_defaults) AS recall
FROM (
    SELECT DISTINCT model_name, p AS threshold,
        (sum(target) OVER at_or_above)::BIGINT AS tp,
        (sum(1 - target) OVER at_or_above)::BIGINT AS fp,
        sum(target) OVER (PARTITION BY model_name) AS n_defaults
    FROM {HOLDOUT_SCORES} WINDOW at_or_above AS (PARTITION BY model_name ORDER BY p DESC))"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, "precision", recall,
    2 * ("precision" * recall) / ("precision" + recall + 1e-10) AS f1
FROM ({PRECISION_RECALL_CURVE})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1"""

_THRESHOLDS = f"(SELECT model_name, threshold FROM ({BEST_F1_THRESHOLD}))"

THRESHOLD_DECISIONS = f"""
SELECT applicant_id, model_name, set_name, {SCORE_OR_NULL} AS p, threshold,
    if({SCORE_OR_NULL} >= threshold, 1, 0) AS prediction
FROM score_log JOIN {_THRESHOLDS} USING (model_name)
WHERE set_name IN ('holdout', 'unlabelled')"""


def _classification_metrics_sql(scores_with_threshold: str) -> str:
    return f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fn)) AS recall,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT model_name, threshold,
            count(*) FILTER (WHERE p >= threshold AND target = 1) AS tp,
            count(*) FILTER (WHERE p >= threshold AND target = 0) AS fp,
            count(*) FILTER (WHERE p < threshold AND target = 1) AS fn,
            count(*) FILTER (WHERE p < threshold AND target = 0) AS tn
        FROM {scores_with_threshold} WHERE threshold IS NOT NULL GROUP BY ALL)"""


CLASSIFICATION_METRICS = _classification_metrics_sql(
    f"{HOLDOUT_SCORES} JOIN {_THRESHOLDS} USING (model_name)"
)

_AT_FINAL_THRESHOLD = f"""(
    SELECT *, (SELECT threshold FROM {_THRESHOLDS} WHERE model_name = 'champion') AS threshold
    FROM {HOLDOUT_SCORES})"""

MODEL_COMPARISON = f"SELECT model_name, threshold, f1 FROM ({_classification_metrics_sql(_AT_FINAL_THRESHOLD)})"


def _rank_sum_metrics_sql(scores: str, group_cols: str) -> str:
    """Build SQL for log loss and AUC, using the Mann-Whitney statistic with midranks for ties."""
    return f"""
    SELECT {group_cols}, count(*) AS n, sum(target)::BIGINT AS n_defaults, n - n_defaults AS n_repaid,
        (sum(target * middle_rank) - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * n_repaid, 0) AS roc_auc,
        avg(-ln(greatest(if(target = 1, p, 1 - p), 1e-15))) AS log_loss
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY p)
            + (count(*) OVER (PARTITION BY {group_cols}, p) - 1) / 2 AS middle_rank
        FROM {scores})
    GROUP BY {group_cols}"""


ROC_AUC = f"""
SELECT model_name, n_defaults, n_repaid, roc_auc
FROM ({_rank_sum_metrics_sql(HOLDOUT_SCORES, "model_name")})"""

_OUT_OF_FOLD = f"{LABELLED_SCORES} WHERE set_name = 'train' AND fold_no IS NOT NULL"

FOLD_VALIDATION_METRICS = f"""
SELECT * EXCLUDE (n_repaid) FROM ({_rank_sum_metrics_sql(_OUT_OF_FOLD, "model_name, fold_no")})"""


def _pivot_scores_sql(*models: str) -> str:
    return ", ".join(
        f"max({SCORE_OR_NULL}) FILTER (WHERE model_name = '{name}') AS p_{name}"
        for name in models
    )


ALIGN_BASE_SCORES = f"""
SELECT applicant_id, set_name, max(target) AS target, {_pivot_scores_sql("alpha", "beta", "gamma")},
    count({SCORE_OR_NULL}) = 3 AS is_complete
FROM score_log WHERE model_name IN ('alpha', 'beta', 'gamma') GROUP BY applicant_id, set_name"""

PREDICTIONS_EXPORT = f"""
SELECT applicant_id, {_pivot_scores_sql("alpha", "beta", "gamma", "champion")} FROM score_log
WHERE set_name = 'unlabelled' AND model_name IN ('alpha', 'beta', 'gamma', 'champion')
GROUP BY applicant_id"""

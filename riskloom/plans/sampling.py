"""Jobs for splitting, weighting and oversampling the labelled applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import APPLICANT_ID, TARGET
from riskloom.jobs import job
from riskloom.operators import splitting
from riskloom.operators.frames import (
    NUMERIC,
    feature_names,
    pack_features,
    union_with_source,
)
from riskloom.operators.imputation import impute_numeric, fit_medians
from riskloom.operators.oversampling import ALL_ROWS, DEFAULTS_ONLY, Oversampling
from riskloom.sources import schemas
from riskloom.sources.dataset import load_table
from riskloom.workspace import map_concurrently, materialize

# Well above the documented 90% recall, to allow for sampling error in the recall estimate.
APPROXIMATE_RECALL = 0.96
# Using smaller cells than the exact search allows more of the search space to be pruned.
APPROXIMATE_CELL_ROWS = 256


@job
def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled applications, stratified by target."""
    return splitting.with_holdout(_load_labels(spark, input_dir))


@job
def fold_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the labelled applications to three shuffled folds of equal size."""
    return splitting.with_folds(_load_labels(spark, input_dir))


@job
def class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 'ratio' and 'balanced' class weights for each labelled application."""
    labels = _load_labels(spark, input_dir)
    counts = splitting.class_counts(labels)
    schemes = (splitting.RATIO_WEIGHTS, splitting.BALANCED_WEIGHTS)
    return labels.withColumns(
        {
            f"weight_{scheme}": splitting.class_weight_column(counts, scheme)
            for scheme in schemes
        }
    )


@job
def minority_neighbors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each defaulted applicant's five nearest neighbors, overall and in the minority class."""
    return _neighbors_in_both_pools(spark, input_dir, Oversampling())


@job
def approx_minority_neighbors(
    spark: SparkSession,
    input_dir: str,
    recall: float = APPROXIMATE_RECALL,
    cell_rows: int = APPROXIMATE_CELL_ROWS,
) -> DataFrame:
    """Find each defaulted applicant's approximate nearest neighbors with at least 90% recall."""
    oversampler = Oversampling(recall=recall, cell_rows=cell_rows)
    return _neighbors_in_both_pools(spark, input_dir, oversampler)


@job
def oversampling_quotas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the synthetic sample count per minority row, weighted by majority-class neighbors."""
    return Oversampling().quotas(_load_numeric_features(spark, input_dir))


@job
def adaptive_oversampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add synthetic defaults to the labelled applications, to about 0.9 per repaid loan."""
    return Oversampling().apply(_load_numeric_features(spark, input_dir))


def _load_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, schemas.LABELLED_APPLICATIONS).select(
        APPLICANT_ID, TARGET
    )


def _load_numeric_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the unscaled numeric features, imputed with the median, or 0 if there is no median."""
    applications = load_table(spark, input_dir, schemas.LABELLED_APPLICATIONS)
    columns = feature_names(applications, NUMERIC)
    fill_values = {
        name: median or 0.0
        for name, median in fit_medians(applications, columns).items()
    }
    return materialize(
        pack_features(impute_numeric(applications, fill_values), columns)
    )


def _neighbors_in_both_pools(
    spark: SparkSession, input_dir: str, oversampler: Oversampling
) -> DataFrame:
    features = _load_numeric_features(spark, input_dir)
    pools = (ALL_ROWS, DEFAULTS_ONLY)
    neighbors = map_concurrently(
        spark, lambda pool: oversampler.neighbors_of_defaults(features, pool), pools
    )
    return union_with_source(dict(zip(pools, neighbors)), "pool").select(
        APPLICANT_ID,
        "pool",
        "neighbor_rank",
        "neighbor_id",
        "neighbor_target",
        "distance",
    )

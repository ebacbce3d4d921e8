"""Jobs for feature imputation, encoding, standardization and selection."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import APPLICANT_ID, FEATURES, LABELLED_SOURCE, SOURCE, TARGET
from riskloom.jobs import job
from riskloom.operators import imputation
from riskloom.operators.applicants import align_application_schemas
from riskloom.operators.encoding import CategoryEncoder, category_codes
from riskloom.operators.frames import (
    CATEGORICAL,
    NUMERIC,
    feature_names,
    key_and_label_columns,
    pack_features,
    select_columns,
    union_with_source,
)
from riskloom.operators.mutual_information import mutual_information
from riskloom.operators.preparation import Preprocessor
from riskloom.operators.scaling import Scaler
from riskloom.operators.selection import SELECTED_FEATURES, FeatureRanking
from riskloom.plans.features import build_feature_tables
from riskloom.sources import schemas
from riskloom.sources.dataset import load_table, load_tables
from riskloom.sources.sinks import write_tables
from riskloom.workspace import map_concurrently, resolve_output_folder

logger = logging.getLogger(__name__)


@job
def feature_fill_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each application feature's role, missing value count and imputation value."""
    return _transform_each_source(spark, input_dir, imputation.fill_value_report)


@job
def approx_feature_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric application features in a single pass."""

    def compute_medians(applications: DataFrame) -> DataFrame:
        return imputation.approximate_medians(
            applications, feature_names(applications, NUMERIC)
        )

    return _transform_each_source(spark, input_dir, compute_medians)


@job
def median_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing numeric application features with the exact median of each source."""

    def impute(applications: DataFrame) -> DataFrame:
        columns = feature_names(applications, NUMERIC)
        medians = imputation.fit_medians(applications, columns)
        return pack_features(
            imputation.impute_numeric(applications, medians), columns
        ).drop(TARGET)

    return _transform_each_source(spark, input_dir, impute)


@job
def mode_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing categorical application features with the mode of each source."""

    def impute(applications: DataFrame) -> DataFrame:
        columns = feature_names(applications, CATEGORICAL)
        categories = select_columns(applications, [APPLICANT_ID, *columns])
        return imputation.impute_categorical(
            categories, imputation.fit_modes(categories, columns)
        )

    return _transform_each_source(spark, input_dir, impute)


@job
def label_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label-encode the categorical application features by sort order within each source."""

    def encode(applications: DataFrame) -> DataFrame:
        columns = feature_names(applications, CATEGORICAL)
        categories = select_columns(applications, [APPLICANT_ID, *columns])
        return CategoryEncoder.fit(categories, columns).encode(categories)

    return _transform_each_source(spark, input_dir, encode)


@job
def category_code_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find categories whose codes differ when the two application tables are encoded separately."""
    sources = load_applications(spark, input_dir)

    def compute_codes(source: str) -> DataFrame:
        codes = category_codes(
            sources[source], feature_names(sources[source], CATEGORICAL)
        )
        return codes.withColumnsRenamed({"code": f"{source}_code", "n": f"n_{source}"})

    train_codes, test_codes = map_concurrently(spark, compute_codes, sources)
    join_keys = ["feature", "category"]
    return (
        test_codes.join(train_codes, join_keys, "left")
        .filter("train_code IS DISTINCT FROM test_code")
        .selectExpr(
            *join_keys,
            "train_code",
            "test_code",
            "coalesce(n_train, 0) AS n_train",
            "n_test",
        )
    )


@job
def prepare_with_training_fit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the unlabelled applications with a preprocessor fitted on the labelled ones.

    The medians, modes and category codes are saved to ``preparation``, then reloaded and applied.
    """
    train_df, test_df = load_applications(spark, input_dir).values()
    path = f"{resolve_output_folder(spark, output_dir, 'preparation')}/preparation"
    Preprocessor.fit(train_df).save(path)
    preprocessor = Preprocessor.load(spark, path)
    return pack_features(preprocessor.apply(test_df), list(preprocessor.roles))


@job
def standardize_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert numeric features to z-scores with a scaler fitted on the labelled applications.

    The means and scales are saved to ``scaler``.
    """
    sources = load_applications(spark, input_dir)
    columns = feature_names(sources[LABELLED_SOURCE], NUMERIC)
    packed = {source: pack_features(df, columns) for source, df in sources.items()}
    scaler = Scaler.fit(packed[LABELLED_SOURCE], columns)
    scaler.save(spark, f"{resolve_output_folder(spark, output_dir, 'scaler')}/scaler")
    return scaler.apply(union_with_source(packed, SOURCE).drop(TARGET))


@job
def prepared_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write imputed, all-numeric ``train`` and ``test`` tables, each preprocessed independently.

    The returned DataFrame packs the written feature columns into one array.
    """
    feature_tables = build_feature_tables(load_tables(spark, input_dir))
    preprocessor, prepared = prepare_sources(feature_tables)
    written = write_tables(
        prepared, resolve_output_folder(spark, output_dir, "prepared-features")
    )
    columns = list(preprocessor.roles)
    packed = {source: pack_features(df, columns) for source, df in written.items()}
    return union_with_source(packed, SOURCE).select(
        SOURCE, APPLICANT_ID, TARGET, FEATURES
    )


@job
def application_mutual_information(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each preprocessed application feature's mutual information with the target."""
    applications = load_table(spark, input_dir, schemas.LABELLED_APPLICATIONS)
    preprocessor = Preprocessor.fit(applications)
    ranking = rank_features(preprocessor.apply(applications), preprocessor)
    return ranking.to_frame(spark).select("feature", "position", "mi")


@job
def select_best_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = SELECTED_FEATURES,
) -> DataFrame:
    """Rank all features by mutual information with the target and select the top ``k``.

    Writes ``selected_features``, plus preprocessed ``train`` and ``test`` tables restricted to
    those features.
    """
    feature_tables = build_feature_tables(load_tables(spark, input_dir))
    preprocessor, prepared = prepare_sources(feature_tables)
    ranking = rank_features(prepared[LABELLED_SOURCE], preprocessor, k)
    outputs = {
        source: select_columns(df, [*key_and_label_columns(df), *ranking.selected])
        for source, df in prepared.items()
    }
    report = ranking.to_frame(spark)
    outputs["selected_features"] = report.filter("selected").drop("selected")
    write_tables(outputs, resolve_output_folder(spark, output_dir, "selected-features"))
    return report


def load_applications(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Load the labelled and unlabelled applications by source, with aligned feature columns."""
    return align_application_schemas(
        load_tables(spark, input_dir, schemas.APPLICATION_TABLES)
    )


def prepare_sources(
    sources: Mapping[str, DataFrame], use_training_fit: bool = False
) -> tuple[Preprocessor, dict[str, DataFrame]]:
    """Return the labelled source's preprocessor and the preprocessed DataFrames by source.

    Each source is fitted independently unless ``use_training_fit`` is set, in which case all
    sources use the labelled source's preprocessor.
    """
    fit_sources = [LABELLED_SOURCE] if use_training_fit else list(sources)
    spark = sources[LABELLED_SOURCE].sparkSession
    fitted = map_concurrently(
        spark, lambda source: Preprocessor.fit(sources[source]), fit_sources
    )
    preprocessors = dict(zip(fit_sources, fitted))
    train_preprocessor = preprocessors[LABELLED_SOURCE]
    return train_preprocessor, {
        source: preprocessors.get(source, train_preprocessor).apply(df)
        for source, df in sources.items()
    }


def rank_features(
    prepared_df: DataFrame, preprocessor: Preprocessor, k: int = SELECTED_FEATURES
) -> FeatureRanking:
    """Rank the features of a preprocessed, labelled table by mutual information with its label."""
    scores = mutual_information(prepared_df, preprocessor.usable_features)
    ranking = FeatureRanking.from_scores(list(preprocessor.roles), scores, k)
    logger.info(
        "Selected %d features: %s", len(ranking.selected), ", ".join(ranking.selected)
    )
    return ranking


def _transform_each_source(
    spark: SparkSession, input_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sources = load_applications(spark, input_dir)
    results = map_concurrently(spark, transform, sources.values())
    return union_with_source(dict(zip(sources, results)), SOURCE)

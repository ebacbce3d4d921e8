"""Feature preprocessing: missing value imputation and categorical encoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import double_literal
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import (
    CATEGORICAL,
    NUMERIC,
    feature_names,
    infer_feature_types,
    replace_columns,
)
from riskloom.operators.imputation import impute_numeric, fit_medians
from riskloom.sources.sinks import read_parameters, write_parameters
from riskloom.workspace import run_concurrently


@dataclass(frozen=True)
class Preprocessor:
    """Fitted medians, modes and category codes, applicable to training data or new data."""

    roles: dict[str, str]
    medians: dict[str, float | None]
    encoder: CategoryEncoder

    @classmethod
    def fit(cls, df: DataFrame) -> Preprocessor:
        """Fit on all columns except the key and label, inferring feature types from the schema."""
        medians, encoder = run_concurrently(
            df.sparkSession,
            lambda: fit_medians(df, feature_names(df, NUMERIC)),
            lambda: CategoryEncoder.fit(df, feature_names(df, CATEGORICAL)),
        )
        return cls(infer_feature_types(df), medians, encoder)

    @property
    def usable_features(self) -> list[str]:
        """The features with at least one non-missing value at fit time, in column order."""
        return [
            name
            for name in self.roles
            if self.medians.get(name) is not None or self.encoder.has_values(name)
        ]

    def fill_value(self, name: str) -> float:
        """Return the imputation value for a usable feature: its median or its encoded mode."""
        return (
            self.medians[name]
            if name in self.medians
            else float(self.encoder.mode_code(name))
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute numeric features as doubles and encode categorical ones as integers, row by row.

        A feature that was entirely missing at fit time is null in every row.
        """
        missing_features = [name for name in self.roles if name not in df.columns]
        if missing_features:
            raise ValueError(
                f"The rows lack fitted features: {', '.join(missing_features)}"
            )
        prepared_df = impute_numeric(self.encoder.encode(df), self.medians)
        unfitted_features = [
            name for name, median in self.medians.items() if median is None
        ]
        return replace_columns(
            prepared_df, dict.fromkeys(unfitted_features, double_literal(None))
        )

    def save(self, path: str) -> None:
        """Write the fitted parameters to ``path``, overwriting any existing ones."""
        spark = self.encoder.codes.sparkSession
        rows = [
            (name, role, self.medians.get(name)) for name, role in self.roles.items()
        ]
        schema = "feature string, role string, median double"
        run_concurrently(
            spark,
            lambda: write_parameters(spark, rows, schema, f"{path}/features"),
            lambda: self.encoder.save(f"{path}/category_codes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        rows = read_parameters(spark, f"{path}/features")
        categorical_features = [name for name, role, _ in rows if role == CATEGORICAL]
        return cls(
            roles={name: role for name, role, _ in rows},
            medians={name: median for name, role, median in rows if role == NUMERIC},
            encoder=CategoryEncoder.load(
                spark, categorical_features, f"{path}/category_codes"
            ),
        )

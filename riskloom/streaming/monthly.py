"""Incrementally load monthly loan and card balances without rescanning earlier history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.columns import APPLICANT_ID
from riskloom.jobs import job
from riskloom.operators.applicants import distinct_applicant_keys
from riskloom.operators.history import CREDIT_CARD_ROLLUP, POS_CASH_ROLLUP
from riskloom.sources import schemas
from riskloom.sources.dataset import load_tables
from riskloom.sources.load_log import LogStructuredTable


class MonthlyFeatureStore:
    """Loan and card features per applicant, stored as partial aggregates of the monthly loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = LogStructuredTable(spark, folder, _merge)

    def add_load(
        self,
        load_no: int,
        loan_balances: DataFrame,
        card_balances: DataFrame,
        applicants: DataFrame,
    ) -> None:
        """Upsert totals for the ``applicants`` present in the load. Replaying a load is a no-op."""
        totals = (
            POS_CASH_ROLLUP.totals(loan_balances)
            .join(CREDIT_CARD_ROLLUP.totals(card_balances), APPLICANT_ID, "full")
            .join(applicants, APPLICANT_ID, "left_semi")
            .withColumn("last_load", lit(load_no))
        )
        self._totals.add(load_no, totals)

    def features(self) -> DataFrame:
        """Return one row per applicant, with null features for tables where they have no rows."""
        feature_names = [
            *POS_CASH_ROLLUP.feature_names,
            *CREDIT_CARD_ROLLUP.feature_names,
        ]
        loans = POS_CASH_ROLLUP.with_features(self._totals.read())
        return CREDIT_CARD_ROLLUP.with_features(loans).select(
            APPLICANT_ID, *feature_names, "last_load"
        )


@job
def merge_monthly_load(
    spark: SparkSession, input_dir: str, output_dir: str, load_no: int
) -> DataFrame:
    """Merge one monthly load into the stored loan and card features in ``output_dir``.

    ``input_dir`` contains the applications and only this load's loan and card balances.
    """
    specs = [*schemas.APPLICATION_TABLES, schemas.POS_CASH, schemas.CREDIT_CARDS]
    tables = load_tables(spark, input_dir, specs)
    loans = tables[schemas.POS_CASH.name]
    cards = tables[schemas.CREDIT_CARDS.name]
    store = MonthlyFeatureStore(spark, f"{output_dir}/features")
    store.add_load(load_no, loans, cards, distinct_applicant_keys(tables))
    return store.features()


def _merge(rows: DataFrame) -> DataFrame:
    agg_exprs = [*POS_CASH_ROLLUP.merged_totals(), *CREDIT_CARD_ROLLUP.merged_totals()]
    return rows.groupBy(APPLICANT_ID).agg(
        *agg_exprs, F.max("last_load").alias("last_load")
    )

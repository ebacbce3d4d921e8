"""Aggregate the six history tables to one row per applicant.

Every rollup is built from *totals*: mergeable partial aggregates such as counts and sums. They are
combined before any shuffle, so an account with a third of all rows shuffles one row per task, and
the same definitions work for full tables, streams and incremental monthly loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from riskloom.columns import APPLICANT_ID, BUREAU_CREDIT_ID, ROW_NUMBER
from riskloom.functions.missing import nan_to_null, drop_missing
from riskloom.functions.sql_text import array_of
from riskloom.operators.frames import union_all
from riskloom.operators.lookup import join_lookup
from riskloom.sources import schemas

RECENT_PAYMENTS = 3

# Days past due is null for an unpaid instalment; greatest(..., 0) would treat it as paid on time.
PAST_DUE_DAYS = (
    "IF(days_entry_payment < days_instalment, 0D, days_entry_payment - days_instalment)"
)
OVERDUE_FLAG = "IF(sk_dpd > 0, 1, 0)"
CREDIT_UTILIZATION = "try_divide(amt_balance, amt_credit_limit_actual + 1)"


@dataclass(frozen=True)
class Rollup:
    """An aggregation that counts non-null ``counted`` values and averages non-missing values.

    ``means`` maps each feature to the SQL expression that it averages.
    """

    count: str
    counted: str
    means: Mapping[str, str]

    def features(
        self, df: DataFrame, keys: Sequence[str] = (APPLICANT_ID,)
    ) -> DataFrame:
        """Return one row of features per key."""
        return self.with_features(self.totals(df, keys)).select(
            *keys, *self.feature_names
        )

    def totals(self, df: DataFrame, keys: Sequence[str] = (APPLICANT_ID,)) -> DataFrame:
        """Return one row of partial aggregates per key."""
        agg_exprs = [
            F.expr(f"{expr} AS {name}") for name, expr in self._totals().items()
        ]
        return nan_to_null(df).groupBy(*keys).agg(*agg_exprs)

    def merged_totals(self) -> list[Column]:
        """Return the expressions that merge several rows of partial aggregates into one."""
        return [F.expr(f"sum({name}) AS {name}") for name in self._totals()]

    def with_features(self, totals: DataFrame) -> DataFrame:
        """Add the feature columns computed from the partial aggregates in ``totals``."""
        feature_exprs = (f"{expr} AS {name}" for name, expr in self._formulas().items())
        return totals.selectExpr("*", *feature_exprs)

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The feature names, in output order."""
        return tuple(self._formulas())

    def _totals(self) -> dict[str, str]:
        agg_exprs = {f"{self.count}_n": f"count({self.counted})"}
        for name, expr in self.means.items():
            agg_exprs |= {
                f"{name}_sum": f"sum(double({expr}))",
                f"{name}_n": f"count({expr})",
            }
        return agg_exprs

    def _formulas(self) -> dict[str, str]:
        mean_exprs = {name: f"try_divide({name}_sum, {name}_n)" for name in self.means}
        return {self.count: f"{self.count}_n"} | mean_exprs


class PaymentRollup(Rollup):
    """A rollup that also keeps the last payments in file order and averages their days past due."""

    def totals(self, df: DataFrame, keys: Sequence[str] = (APPLICANT_ID,)) -> DataFrame:
        def payment_sql(recency: int) -> str:
            fields = (ROW_NUMBER, "days_late")
            exprs = (
                f"max(IF(recency = {recency}, {name}, NULL)) AS {name}"
                for name in fields
            )
            return f"struct({', '.join(exprs)})"

        # A fixed-size array keeps this a hash aggregation; collect_list would add a second sort.
        payments_sql = array_of(
            payment_sql(recency) for recency in range(1, RECENT_PAYMENTS + 1)
        )
        past_due_df = nan_to_null(df).selectExpr(
            *keys, ROW_NUMBER, f"{PAST_DUE_DAYS} AS days_late"
        )
        last_payments_df = (
            last_n_rows_per_key(past_due_df, keys, [ROW_NUMBER], RECENT_PAYMENTS)
            .groupBy(*keys)
            .agg(F.expr(f"{payments_sql} AS last_payments"))
        )
        return super().totals(df, keys).join(last_payments_df, list(keys))

    def merged_totals(self) -> list[Column]:
        # Unused array slots have a null row number, so they sort last.
        sorted_sql = "sort_array(flatten(collect_list(last_payments)), false)"
        last_payments = F.expr(
            f"slice({sorted_sql}, 1, {RECENT_PAYMENTS}) AS last_payments"
        )
        return [*super().merged_totals(), last_payments]

    def _formulas(self) -> dict[str, str]:
        days_late_exprs = [
            f"get(last_payments, {i}).days_late" for i in range(RECENT_PAYMENTS)
        ]
        total = " + ".join(f"coalesce({expr}, 0D)" for expr in days_late_exprs)
        n_paid = " + ".join(f"int({expr} IS NOT NULL)" for expr in days_late_exprs)
        return super()._formulas() | {
            "install_past_due_last3": f"try_divide({total}, {n_paid})"
        }


BUREAU_ROLLUP = Rollup(
    count="bureau_count",
    counted=BUREAU_CREDIT_ID,
    means={
        "bureau_credit_sum_mean": "amt_credit_sum",
        "bureau_days_credit_mean": "days_credit",
    },
)
PREVIOUS_APPLICATION_ROLLUP = Rollup(
    count="prev_app_count",
    counted="sk_id_prev",
    means={
        "prev_app_amt_mean": "amt_application",
        "prev_app_rate_down_payment_mean": "rate_down_payment",
    },
)
INSTALLMENT_ROLLUP = PaymentRollup(
    count="install_count",
    counted="sk_id_prev",
    means={"install_amt_mean": "amt_payment", "install_past_due_mean": PAST_DUE_DAYS},
)
POS_CASH_ROLLUP = Rollup(
    count="pos_count",
    counted="sk_id_prev",
    means={"pos_overdue_rate": OVERDUE_FLAG, "pos_instalment_mean": "cnt_instalment"},
)
CREDIT_CARD_ROLLUP = Rollup(
    count="cc_count",
    counted="sk_id_prev",
    means={
        "cc_utilization_mean": CREDIT_UTILIZATION,
        "cc_payment_mean": "amt_payment_total_current",
    },
)

BALANCE_FEATURES = ("bureau_balance_min_month", "bureau_balance_c_status_ratio")
HISTORY_FEATURES = (
    *BUREAU_ROLLUP.feature_names,
    *BALANCE_FEATURES,
    *PREVIOUS_APPLICATION_ROLLUP.feature_names,
    *INSTALLMENT_ROLLUP.feature_names,
    *POS_CASH_ROLLUP.feature_names,
    *CREDIT_CARD_ROLLUP.feature_names,
)


def build_history_features(
    tables: Mapping[str, DataFrame], applicants: DataFrame | None = None
) -> DataFrame:
    """Build ``HISTORY_FEATURES`` for ``applicants``, or by default for all applicants with history.

    A table's features are null for applicants with no rows in it. Every rollup is already
    partitioned by applicant, so the join to ``applicants`` needs no additional shuffle.
    """
    bureau = tables[schemas.BUREAU.name]
    rollups = [
        BUREAU_ROLLUP.features(bureau),
        aggregate_applicant_balances(
            bureau, aggregate_credit_balances(tables[schemas.BUREAU_BALANCE.name])
        ),
        PREVIOUS_APPLICATION_ROLLUP.features(
            tables[schemas.PREVIOUS_APPLICATIONS.name]
        ),
        INSTALLMENT_ROLLUP.features(tables[schemas.INSTALLMENTS.name]),
        POS_CASH_ROLLUP.features(tables[schemas.POS_CASH.name]),
        CREDIT_CARD_ROLLUP.features(tables[schemas.CREDIT_CARDS.name]),
    ]
    if applicants is None:
        agg_exprs = [F.max(name).alias(name) for name in HISTORY_FEATURES]
        return union_all(rollups).groupBy(APPLICANT_ID).agg(*agg_exprs)
    keys_df = applicants.select(APPLICANT_ID).distinct()
    return reduce(
        lambda left, right: left.join(right, APPLICANT_ID, "left"), rollups, keys_df
    )


def last_n_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key by ``order``, with ``recency`` 1 for the last row.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so a hot key shuffles
    ``n`` rows per task instead of all of them.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return df.withColumn("recency", row_number().over(window)).filter(f"recency <= {n}")


def recent_lateness(payments: DataFrame, n: int = RECENT_PAYMENTS) -> DataFrame:
    """Summarize days past due over each applicant's last ``n`` payments by due date, paid or not."""
    past_due_df = nan_to_null(drop_missing(payments, "days_instalment")).selectExpr(
        APPLICANT_ID, ROW_NUMBER, "days_instalment", f"{PAST_DUE_DAYS} AS days_late"
    )
    recent_df = last_n_rows_per_key(
        past_due_df, [APPLICANT_ID], ["days_instalment", ROW_NUMBER], n
    )
    return recent_df.groupBy(APPLICANT_ID).agg(
        F.expr("int(count(*)) AS n_recent"),
        F.expr("int(count(days_late)) AS n_paid"),
        F.expr("max(days_instalment) AS last_due_day"),
        F.expr("avg(days_late) AS past_due_recent_mean"),
    )


def credit_totals(states: DataFrame) -> DataFrame:
    """Return each credit's earliest month and its total and closed monthly record counts."""
    return states.groupBy(BUREAU_CREDIT_ID).agg(
        F.expr("min(months_balance) AS first_month"),
        F.expr("count(*) AS n_months"),
        F.expr("count_if(status = 'C') AS n_closed"),
    )


def merge_credit_totals(totals: DataFrame) -> DataFrame:
    """Combine several rows of :func:`credit_totals` per credit into one."""
    return totals.groupBy(BUREAU_CREDIT_ID).agg(
        F.expr("min(first_month) AS first_month"),
        F.expr("sum(n_months) AS n_months"),
        F.expr("sum(n_closed) AS n_closed"),
    )


def finalize_credit_totals(totals: DataFrame) -> DataFrame:
    """Compute ``BALANCE_FEATURES`` per credit from :func:`credit_totals`."""
    min_month_col, ratio_col = BALANCE_FEATURES
    return totals.selectExpr(
        BUREAU_CREDIT_ID,
        f"first_month AS {min_month_col}",
        f"n_closed / n_months AS {ratio_col}",
    )


def aggregate_credit_balances(states: DataFrame) -> DataFrame:
    """Return each credit's earliest month and fraction of months with a closed status."""
    return finalize_credit_totals(credit_totals(states))


def join_credit_balances(bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Left-join :func:`aggregate_credit_balances` to bureau rows; unmatched credits get nulls."""
    return join_lookup(bureau, balances, [BUREAU_CREDIT_ID], "left")


def aggregate_applicant_balances(bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Average :func:`aggregate_credit_balances` over each applicant's bureau rows.

    Every bureau row has equal weight, regardless of how many months of history its credit has.
    """
    credits_df = join_credit_balances(
        bureau.select(APPLICANT_ID, BUREAU_CREDIT_ID), balances
    )
    mean_exprs = [F.expr(f"avg({name}) AS {name}") for name in BALANCE_FEATURES]
    return credits_df.groupBy(APPLICANT_ID).agg(*mean_exprs)

"""Derive credit ratings and a loan's expected profit and loss from its probability of default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class RatingScale:
    """Ratings from best to worst, with the default probability thresholds between them."""

    ratings: tuple[str, ...] = ("A", "B", "C", "D", "E")
    cuts: tuple[float, ...] = (0.1, 0.3, 0.5, 0.7)

    def __post_init__(self) -> None:
        if not self.cuts or len(self.ratings) != len(self.cuts) + 1:
            raise ValueError(
                "A rating scale needs at least one cut and one more rating than cuts"
            )
        if list(self.cuts) != sorted(set(self.cuts)):
            raise ValueError(f"Rating cuts must rise strictly, got {self.cuts}")

    def rating(self, default_prob: Column) -> Column:
        """Map a probability to a rating. Boundary values get the worse rating, nulls the worst."""
        rating_expr = when(default_prob < self.cuts[0], self.ratings[0])
        for threshold, rating in zip(self.cuts[1:], self.ratings[1:]):
            rating_expr = rating_expr.when(default_prob < threshold, rating)
        return rating_expr.otherwise(self.ratings[-1])


@dataclass(frozen=True)
class LoanTerms:
    """Loan amount, interest rate and loss given default. ``amount`` may be a column name."""

    amount: float | str = 1000.0
    interest_rate: float = 0.1
    loss_given_default: float = 0.5

    def principal(self) -> Column:
        """Return the loan principal as a column."""
        return (
            col(self.amount)
            if isinstance(self.amount, str)
            else lit(float(self.amount))
        )

    def interest(self, repaid: Column) -> Column:
        """Return the interest earned. ``repaid`` may be a loan count or a probability."""
        return repaid * self.principal() * self.interest_rate

    def loss(self, defaulted: Column) -> Column:
        """Return the credit loss. ``defaulted`` may be a loan count or a probability."""
        return defaulted * self.principal() * self.loss_given_default

    def expected_profit(self, default_prob: Column) -> Column:
        """Return expected interest minus expected loss for a single loan."""
        return self.interest(1 - default_prob) - self.loss(default_prob)


STANDARD_SCALE = RatingScale()
STANDARD_LOAN = LoanTerms()


@dataclass(frozen=True)
class LendingPolicy:
    """A lender's rating scale and loan terms."""

    scale: RatingScale = STANDARD_SCALE
    terms: LoanTerms = STANDARD_LOAN


CURRENT_POLICY = LendingPolicy()

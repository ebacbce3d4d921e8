"""DuckDB reference queries for each stream's output once all input has been processed.

The output matches the batch job's, regardless of arrival order or micro-batch boundaries.
"""

from riskloom.plans import features_sql, portfolio_sql

CURRENT_INSTALLMENT_FEATURES = features_sql.INSTALLMENT_FEATURES
CURRENT_BALANCE_PER_APPLICANT = features_sql.BALANCE_PER_APPLICANT
CURRENT_PORTFOLIO_LOSS = portfolio_sql.PORTFOLIO_EXPECTED_LOSS

ENRICHED_APPLICATIONS = f"""
SELECT * EXCLUDE (source) FROM ({features_sql.DERIVED_AND_HISTORY_FEATURES})
WHERE source = 'test'"""

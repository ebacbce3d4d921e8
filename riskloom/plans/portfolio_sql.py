"""DuckDB reference queries for the portfolio jobs, run on a view named ``score_log``."""

from riskloom.plans.evaluation_sql import SCORE_OR_NULL
from riskloom.plans.features_sql import number

_SCORES_WITH_RATING_AND_PROFIT = f"""(
    SELECT *, (1 - p) * 1e3 * 1e-1 - p * 1e3 * 5e-1 AS profit,
        CASE WHEN p < 1e-1 THEN 'A' WHEN p < 3e-1 THEN 'B' WHEN p < 5e-1 THEN 'C'
            WHEN p < 7e-1 THEN 'D' ELSE 'E' END AS rating
    FROM (SELECT * REPLACE ({SCORE_OR_NULL} AS p) FROM score_log))"""
_SCORED = f"(SELECT * FROM {_SCORES_WITH_RATING_AND_PROFIT} WHERE p IS NOT NULL)"
_HOLDOUT = (
    f"(SELECT * FROM {_SCORED} WHERE set_name = 'holdout' AND target IS NOT NULL)"
)
_MEASURES = f"""(
    SELECT model_name, set_name, unnest(['probability', 'profit']) AS measure,
        unnest([p, profit]) AS value
    FROM {_SCORED})"""

CREDIT_RATINGS = f"SELECT applicant_id, model_name, set_name, p, rating FROM {_SCORES_WITH_RATING_AND_PROFIT}"

RATING_DISTRIBUTION = f"""
SELECT model_name, set_name, rating, count(*) AS n,
    (row_number() OVER (PARTITION BY model_name, set_name ORDER BY n DESC, rating))::INT
        AS size_rank
FROM {_SCORES_WITH_RATING_AND_PROFIT} GROUP BY model_name, set_name, rating"""

RATING_BACKTEST = f"""
SELECT model_name, rating, count(*) AS n, sum(target)::BIGINT AS n_defaults, avg(p) AS avg_pd,
    n_defaults / n AS default_rate, 5e2 * avg_pd * n AS expected_loss,
    5e2 * n_defaults AS realized_loss
FROM {_HOLDOUT} GROUP BY model_name, rating"""

RATING_AGREEMENT = f"""
SELECT *, n / sum(n) OVER (PARTITION BY model_a, model_b) AS share
FROM (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.rating AS rating_a,
        b.rating AS rating_b, count(*) AS n
    FROM {_SCORED} AS a JOIN {_SCORED} AS b USING (applicant_id)
    WHERE a.model_name < b.model_name GROUP BY ALL)"""

LENDING_POLICY_IMPACT = f"""
SELECT model_name, set_name, rating AS current_rating,
    CASE WHEN p < 5e-2 THEN 'A' WHEN p < 2e-1 THEN 'B' WHEN p < 4e-1 THEN 'C'
        WHEN p < 6e-1 THEN 'D' ELSE 'E' END AS proposed_rating,
    count(*) AS n, avg(p) AS avg_pd, 5e2 * sum(p) AS current_loss, 1125 * sum(p) AS proposed_loss,
    sum(profit) AS current_profit, sum(350 - 1475 * p) AS proposed_profit
FROM {_SCORED} GROUP BY ALL"""

EXPECTED_PROFIT = f"""
SELECT applicant_id, model_name, set_name, profit AS expected_profit FROM {_SCORES_WITH_RATING_AND_PROFIT}"""

AVERAGE_EXPECTED_PROFIT = f"""
SELECT model_name, set_name, count(*) AS n, avg(profit) AS avg_expected_profit
FROM {_SCORED} GROUP BY model_name, set_name"""

PORTFOLIO_EXPECTED_LOSS = f"""
SELECT model_name, set_name, rating, count(*) AS n, avg(p) AS avg_pd,
    5e2 * avg_pd * n AS expected_loss
FROM {_SCORED} GROUP BY model_name, set_name, rating"""

EXPOSURE_WEIGHTED_PORTFOLIO = f"""
SELECT model_name, set_name, rating, count(*) AS n, sum(amt_credit) AS exposure,
    sum(p * amt_credit) / nullif(exposure, 0) AS weighted_pd,
    sum(p * amt_credit * 5e-1) AS expected_loss,
    sum((1 - p) * amt_credit * 1e-1 - p * amt_credit * 5e-1) AS expected_profit
FROM {_SCORED} WHERE {number("amt_credit")} IS NOT NULL GROUP BY model_name, set_name, rating"""

APPROVAL_CUTOFF_PROFIT = f"""
SELECT *, 1e2 * (n_approved - n_defaults) - 5e2 * n_defaults AS realized_profit,
    row_number() OVER (PARTITION BY model_name ORDER BY realized_profit DESC, cutoff) = 1 AS is_best
FROM (
    SELECT model_name, p AS cutoff, (sum(count(*)) OVER approved)::BIGINT AS n_approved,
        (sum(sum(target)) OVER approved)::BIGINT AS n_defaults,
        sum(sum(100 - 600 * p)) OVER approved AS expected_profit
    FROM {_HOLDOUT} GROUP BY model_name, p
    WINDOW approved AS (PARTITION BY model_name ORDER BY p))"""

SCORE_HISTOGRAMS = f"""
WITH extents AS (
    SELECT model_name, set_name, measure, count(*) AS n, min(value) AS low, max(value) AS high,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM {_MEASURES} GROUP BY ALL),
layouts AS (
    SELECT *, if(low = high, 1, ceil(greatest(log2(n) + 1,
        least(2 * sqrt(n), (high - low) * pow(n, 1 / 3) / nullif(2 * iqr, 0)))))::INT AS k
    FROM extents),
bins AS (
    SELECT *, low + bin_no * ((high - low) / k) AS lo,
        if(bin_no = k - 1, high, low + (bin_no + 1) * ((high - low) / k)) AS hi
    FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts))
SELECT model_name, set_name, measure, bin_no, lo, hi,
    count(*) FILTER (WHERE lo <= value AND (value < hi OR bin_no = k - 1)) AS n_values
FROM bins JOIN {_MEASURES} USING (model_name, set_name, measure) GROUP BY ALL"""

SCORE_DENSITIES = f"""
WITH grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS x
    FROM (
        SELECT model_name, set_name, measure, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(*), -2e-1) AS bandwidth,
            unnest(range(200))::INT AS point_no
        FROM {_MEASURES} GROUP BY model_name, set_name, measure HAVING low < high))
SELECT model_name, set_name, measure, point_no, x, bandwidth,
    avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN {_MEASURES} USING (model_name, set_name, measure) GROUP BY ALL"""

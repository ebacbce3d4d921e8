"""DuckDB reference query for the scorecard job, over views named after the input tables."""

from riskloom.plans.preparation_sql import Z_SCORES

SCORECARD_SENSITIVITY = f"""
WITH terms AS (
    SELECT sk_id_curr, feature, coalesce(z, 0) * CASE feature
        WHEN 'ext_source_1' THEN 0.6 WHEN 'ext_source_2' THEN 0.8 WHEN 'ext_source_3' THEN 0.9
        WHEN 'amt_credit' THEN -0.2 WHEN 'days_birth' THEN -0.3 ELSE 0 END AS term
    FROM ({Z_SCORES}) WHERE source = 'train'),
variants AS (
    SELECT *, 2.5 + sum(term) OVER (PARTITION BY sk_id_curr) AS points,
        unnest([9e-1, 1e0, 11e-1]) AS multiplier
    FROM terms)
SELECT feature, multiplier,
    avg(abs(1 / (1 + exp(points + (multiplier - 1) * term)) - 1 / (1 + exp(points)))) AS sensitivity
FROM variants GROUP BY ALL"""

"""Brute-force DuckDB reference queries for the sampling jobs. Suitable for small tables only."""

from riskloom.plans.preparation_sql import MEDIAN_IMPUTATION

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
    sum(1 - target) OVER () / count(*) OVER (PARTITION BY target) AS weight_ratio,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY target)) AS weight_balanced
FROM application_train"""

MINORITY_NEIGHBORS = f"""
WITH points AS (
    SELECT sk_id_curr, target, [coalesce(x, 0) FOR x IN features] AS vector
    FROM ({MEDIAN_IMPUTATION}) JOIN application_train USING (sk_id_curr) WHERE source = 'train'),
members AS (SELECT *, unnest(if(target = 1, ['all', 'minority'], ['all'])) AS pool FROM points)
SELECT own.sk_id_curr, pool,
    (row_number() OVER (
        PARTITION BY own.sk_id_curr, pool
        ORDER BY list_distance(own.vector, other.vector), other.sk_id_curr))::INT AS neighbor_rank,
    other.sk_id_curr AS neighbor_id, other.target AS neighbor_target,
    list_distance(own.vector, other.vector) AS distance
FROM members AS own JOIN members AS other USING (pool)
WHERE own.target = 1 AND own.sk_id_curr <> other.sk_id_curr
QUALIFY neighbor_rank <= 5"""

OVERSAMPLING_QUOTAS = f"""
WITH hardness AS (
    SELECT sk_id_curr, (count(*) FILTER (WHERE neighbor_target = 0))::INT AS n_majority
    FROM application_train LEFT JOIN ({MINORITY_NEIGHBORS}) USING (sk_id_curr)
    WHERE target = 1 GROUP BY sk_id_curr),
shares AS (
    SELECT *, sum(n_majority) OVER () AS total,
        (SELECT floor((9 * sum(1 - target) - 10 * sum(target)) / 10) FROM application_train) AS goal
    FROM hardness)
SELECT sk_id_curr, n_majority,
    if(goal > 0 AND total > 0, round_even(goal * n_majority / total, 0), 0)::BIGINT AS n_new
FROM shares"""

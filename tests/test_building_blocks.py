"""Tests for running totals, exact quantiles and skewed joins."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from riskloom.operators.lookup import SALT, LookupTable, join_lookup, salt_hot_keys
from riskloom.operators.ordering import (
    RANGE_BUCKET,
    with_rank,
    with_running_totals,
    with_range_buckets,
)
from riskloom.operators.quantiles import exact_quantiles
from tests.comparison import assert_same_rows


def test_running_totals_accumulate_across_range_buckets(frame, as_if_large):
    rows = [("big", i, i % 7) for i in range(500)] + [("small", 3, 5)]
    totals_df = with_running_totals(
        frame("g string, i int, n int", rows), ["g"], -col("i"), ["n"]
    )
    expected = [
        (
            *row,
            sum(n for g, i, n in rows if g == row[0] and i >= row[1]),
            sum(n for g, _, n in rows if g == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(totals_df.select("g", "i", "n", "running_n", "total_n"), expected)


def test_range_buckets_are_balanced_and_rows_are_shuffled_once(
    spark, as_if_large, capsys
):
    df = spark.range(4000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) g", "sqrt(id) x", "1 n"
    )
    sizes = (
        with_range_buckets(df, ["g", "x"])
        .groupBy(RANGE_BUCKET)
        .count()
        .toPandas()["count"]
    )
    assert 80 < len(sizes) < 120 and sizes.max() < 80
    with_running_totals(df, ["g"], "x", ["n"]).explain()
    plan = capsys.readouterr().out.splitlines()
    exchange_children = [
        child for line, child in zip(plan, plan[1:]) if "Exchange" in line
    ]
    assert sum("x#" in child for child in exchange_children) == 1


def test_ranks_strings_in_code_point_order(frame, as_if_large, monkeypatch):
    monkeypatch.setattr("riskloom.operators.ordering.ROWS_PER_SLICE", 2)
    words = ["b", "B", "", " a", "a", "\uff21", "\U0001f600", "e\u0301", "\u00e9"]
    ranked_df = with_rank(
        frame("g int, word string", [(1, w) for w in words]), ["g"], "word", "rank"
    )
    assert_same_rows(ranked_df.select("rank", "word"), enumerate(sorted(words)))


def test_quantiles_match_numpy_across_distributions(frame):
    rng = np.random.default_rng(1)
    groups = {
        "one value": [7.0],
        "even count": [1.0, 2.0, 3.0, 10.0],
        "signed zeros": [-0.0, 0.0, -0.0, 1.0],
        "far apart": [-1e308, -1e300, 5e-324, 1e300, 1e305, 1e308],
        "both signs": rng.normal(size=2000),
        "crowded": 0.5 + rng.random(2000) * 1e-12,
        "one hot value": np.append(np.full(1000, 3.0), rng.normal(3, size=1001)),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = frame(
        "g string, value double", [*rows, ("even count", None), ("no value", None)]
    )
    probs = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "highest": 1.0}
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(df, ["g"], probs).collect()
    }
    assert actual == {
        name: pytest.approx(np.quantile(values, list(probs.values())), rel=1e-15, abs=0)
        for name, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    key_expr = "IF(id % 3 = 0, 0, nullif(id % 50, 7))"
    df = spark.range(600, numPartitions=6).selectExpr(f"{key_expr} AS k")
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS k", "string(id) AS name")
    assert_same_rows(
        join_lookup(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how).collect()
    )


def test_salting_distributes_duplicate_rows(spark):
    df = spark.range(900, numPartitions=9).selectExpr("IF(id % 3 = 0, -1, id) AS k")
    salted_df, _ = salt_hot_keys(df, df.distinct(), ["k"], spark_partition_id(), 100)
    assert salted_df.groupBy("k", SALT).count().agg(F.max("count")).first()[0] <= 110


def test_broadcast_threshold_uses_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.lookup.MAX_BROADCAST_BYTES", 5000)
    assert LookupTable(spark.range(10), ["id"]).fits_broadcast
    for payload in (
        "repeat('x', 1000)",
        "array_repeat(1D, 200)",
        "struct(repeat('x', 1000))",
    ):
        assert not LookupTable(
            spark.range(10).withColumn("v", expr(payload)), ["id"]
        ).fits_broadcast

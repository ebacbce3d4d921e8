"""Tests for holdout splits, fold assignment and class weights."""

import pytest

from riskloom.operators import splitting
from riskloom.plans import sampling


def make_labelled_frame(spark, num_rows, num_partitions=3):
    df = spark.range(num_rows, numPartitions=num_partitions)
    return df.selectExpr("id AS sk_id_curr", "int(id % 12 = 0) AS target")


@pytest.mark.parametrize(
    "counts, quotas",
    [
        ((92, 8), (18, 2)),
        ((5, 0), (1, 0)),
        ((2, 2), (1, 0)),
        ((1, 2), (0, 1)),
        ((0, 0), (0, 0)),
    ],
)
def test_holdout_allocation_uses_largest_remainder(counts, quotas):
    assert splitting.allocate_holdout_counts(dict(enumerate(counts))) == dict(
        enumerate(quotas)
    )


@pytest.mark.parametrize("n", [0, 1, 14, 100_003])
def test_holdout_and_folds_have_exact_sizes(spark, n):
    pdf = splitting.with_folds(
        splitting.with_holdout(make_labelled_frame(spark, n))
    ).toPandas()
    counts = {label: int((pdf.target == label).sum()) for label in (0, 1)}
    holdout_labels = pdf.target[pdf.set_name == "holdout"]
    for label, quota in splitting.allocate_holdout_counts(counts).items():
        assert (holdout_labels == label).sum() == quota
    assert [(pdf.fold_no == f).sum() for f in range(3)] == [
        (n + 2 - f) // 3 for f in range(3)
    ]


def test_assignment_is_randomized_by_seed_and_independent_of_partitioning(spark):
    def assign_splits(df, seed):
        assigned_df = splitting.with_folds(
            splitting.with_holdout(df, seed=seed), seed=seed
        )
        return assigned_df.orderBy("sk_id_curr").toPandas()

    baseline = assign_splits(make_labelled_frame(spark, 6000), seed=42)
    assert baseline.equals(
        assign_splits(make_labelled_frame(spark, 6000).repartition(5), seed=42)
    )
    assert not baseline.equals(assign_splits(make_labelled_frame(spark, 6000), seed=43))
    is_holdout = baseline.set_name == "holdout"
    assert abs(is_holdout.corr(baseline.sk_id_curr)) < 0.05
    assert abs(is_holdout.corr(baseline.fold_no)) < 0.05


@pytest.mark.parametrize("label", [None, 2])
def test_class_counts_rejects_invalid_labels(frame, label):
    with pytest.raises(ValueError, match="1 rows have a target"):
        splitting.class_counts(frame("target int", [(0,), (label,)]))


def test_class_weights():
    assert splitting.class_weights({0: 10, 1: 9}, "ratio") == {0: 1, 1: 10 / 9}
    assert splitting.class_weights({0: 10, 1: 9}, "balanced") == {0: 0.95, 1: 19 / 18}
    assert splitting.class_weights({0: 0, 1: 4}, "ratio") == {1: 0}


def test_jobs_assign_every_labelled_application(spark, small_dir):
    split_counts = (
        sampling.stratified_split(spark, small_dir).groupBy("set_name").count()
    )
    fold_counts = sampling.fold_assignment(spark, small_dir).groupBy("fold_no").count()
    assert dict(split_counts.collect()) == {"train": 1200, "holdout": 300}
    assert dict(fold_counts.collect()) == {0: 500, 1: 500, 2: 500}

"""Tests for streaming and incremental loads: out-of-order data, batching and failure recovery."""

import os
import shutil
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskloom.plans import features_sql
from riskloom.sources import bucketed_table, files
from riskloom.sources.bucketed_table import BucketedTable
from riskloom.sources.load_log import LogStructuredTable
from riskloom.streaming import applications, history, monthly, portfolio, results_sql
from riskloom.streaming.runner import StreamSettings
from tests.comparison import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


class IncrementalDataset:
    """A copy of a dataset with one table randomly split into three files delivered on demand."""

    def __init__(self, source_dir, folder, table):
        shutil.copytree(
            source_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.folder = folder
        self._rows = pq.read_table(f"{source_dir}/{table}.parquet")
        self._parts = np.array_split(
            np.random.default_rng(13).permutation(len(self._rows)), 3
        )
        self._target = folder / f"{table}.parquet"
        self._target.mkdir()

    def deliver(self, *part_ids):
        for part_id in part_ids:
            path = self._target / f"{part_id}.parquet"
            pq.write_table(self._rows.take(self._parts[part_id]), path)
            if part_id == 2:
                backdated_mtime = path.stat().st_mtime - 365 * 86400
                os.utime(path, (backdated_mtime, backdated_mtime))


def delete_first_commit(output_dir):
    """Simulate a crash after the first micro-batch is written but before its checkpoint commit."""
    for name in ("0", ".0.crc"):
        (output_dir / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            history.stream_installment_features,
            "installments_payments",
            results_sql.CURRENT_INSTALLMENT_FEATURES,
        ),
        (
            history.stream_balance_per_applicant,
            "bureau_balance",
            results_sql.CURRENT_BALANCE_PER_APPLICANT,
        ),
        (
            applications.stream_application_features,
            "application_test",
            results_sql.ENRICHED_APPLICATIONS,
        ),
        (
            portfolio.stream_portfolio_loss,
            "score_log",
            results_sql.CURRENT_PORTFOLIO_LOSS,
        ),
    ],
    ids=["payments", "balances", "applications", "scores"],
)
def test_restarted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, job, table, sql
):
    source = IncrementalDataset(awkward_dir, tmp_path / "in", table)
    output_dir = tmp_path / "out"
    job(spark, source.folder, output_dir, ONE_FILE_PER_BATCH).collect()
    source.deliver(0)
    job(spark, source.folder, output_dir, ONE_FILE_PER_BATCH)
    delete_first_commit(output_dir)
    source.deliver(1, 2)
    assert_matches_sql(
        job(spark, source.folder, output_dir, ONE_FILE_PER_BATCH), awkward_dir, sql
    )


def test_stream_supports_single_file_source(spark, tiny_dir, tmp_path):
    portfolio.stream_portfolio_loss(spark, tiny_dir, tmp_path)
    result = portfolio.current_portfolio_loss(spark, tmp_path)
    assert_matches_sql(result, tiny_dir, results_sql.CURRENT_PORTFOLIO_LOSS)


def make_counter_log(spark, folder):
    return LogStructuredTable(
        spark, str(folder), lambda df: df.groupBy("k").sum("n").toDF("k", "n")
    )


def count_stored_rows(folder):
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_loads_are_atomic_and_idempotent(spark, frame, tmp_path, monkeypatch):
    first_rows = [(k, 1) for k in range(20)]
    second_rows = [(0, 10), (20, 10)]

    def add_load(load_id, rows):
        make_counter_log(spark, tmp_path).add(load_id, frame("k long, n long", rows))

    add_load(1, first_rows)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "create_note", Mock(side_effect=InterruptedError))
        add_load(2, second_rows)
    snapshot_before_retry = make_counter_log(spark, tmp_path).read()
    add_load(2, second_rows)
    add_load(1, first_rows)
    assert_same_rows(snapshot_before_retry, first_rows)
    assert_same_rows(
        make_counter_log(spark, tmp_path).read(), [(0, 11), *first_rows[1:], (20, 10)]
    )


def test_small_loads_have_bounded_write_amplification(spark, tmp_path):
    log = make_counter_log(spark, tmp_path)
    log.add(0, spark.range(100_000).selectExpr("id AS k", "1L AS n"))
    for load_id in range(1, 21):
        log.add(
            load_id, spark.range(30, numPartitions=1).selectExpr("id AS k", "1L AS n")
        )
        assert count_stored_rows(tmp_path) <= 100_000 + 2 * 30 * load_id
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) <= 8
    assert_same_rows(log.read().groupBy("n").count(), [(1, 99_970), (21, 30)])


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed_table, "ROWS_PER_BUCKET", 50)
    BucketedTable.write(
        spark.range(1000).selectExpr("id", "-id AS v"), "id", str(tmp_path)
    )
    table = BucketedTable(spark, str(tmp_path))
    paths = list(tmp_path.rglob("*.parquet"))
    assert len(paths) == 20
    for path in paths:
        if not {3, 4} & set(pq.read_table(path)["id"].to_pylist()):
            path.write_text("Spoiled on purpose: reading this file would fail.")
    assert_same_rows(table.rows_of(spark.range(3, 5)), [(3, -3), (4, -4)])


def test_incremental_monthly_loads_match_full_recompute(spark, awkward_dir, tmp_path):
    load_filters = {
        1: "months_balance < -5 OR months_balance IS NULL",
        2: "months_balance >= -5",
    }
    for load_id, month_filter in load_filters.items():
        folder = tmp_path / f"load-{load_id}"
        shutil.copytree(
            awkward_dir, folder, ignore=shutil.ignore_patterns("*_balance.parquet")
        )
        for name in ("pos_cash_balance.parquet", "credit_card_balance.parquet"):
            balances_df = spark.read.parquet(f"{awkward_dir}/{name}")
            balances_df.filter(month_filter).write.parquet(f"{folder}/{name}")
    for load_id in (1, 2, 1):
        result = monthly.merge_monthly_load(
            spark, tmp_path / f"load-{load_id}", tmp_path, load_id
        )
    expected_sql = f"""SELECT * FROM ({features_sql.POS_CASH_FEATURES})
        FULL JOIN ({features_sql.CREDIT_CARD_FEATURES}) USING (sk_id_curr)"""
    assert_matches_sql(result.drop("last_load"), awkward_dir, expected_sql)
    assert {row.last_load for row in result.collect()} == {1, 2}

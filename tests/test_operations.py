"""Tests for the CLI and the shared workspace directory."""

from inspect import signature
from unittest.mock import Mock

import pytest

from riskloom import cli, workspace
from riskloom.jobs import all_jobs
from riskloom.models.boosting import BoostedTrees
from riskloom.plans import portfolio_sql
from tests.comparison import assert_matches_sql, assert_same_rows


def make_mock_session(master, conf):
    sc = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=sc, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.make_unique_path(session, "x").startswith(
        "hdfs:///shared/riskloom/x-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_session("yarn", {}))
    assert workspace.get_shared_folder(make_mock_session("local[2]", {}))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(all_jobs()) <= set(help_tokens)


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    argv = ["rating_distribution", "--input-dir", tiny_dir, "--result", result_dir]
    assert cli.main(argv) == 0
    assert cli.main(argv) == 1, "an existing result folder must be left alone"
    assert_matches_sql(
        spark.read.parquet(result_dir), tiny_dir, portfolio_sql.RATING_DISTRIBUTION
    )


@pytest.mark.parametrize(
    "job",
    [
        name
        for name, job in all_jobs().items()
        if job.__module__.endswith("portfolio")
        and "policy" in signature(job).parameters
    ],
)
def test_policy_options_affect_rating_and_pricing_reports(spark, tiny_dir, job):
    def run_report(*cli_args):
        options = cli.build_parser().parse_args(
            [job, "--input-dir", tiny_dir, *cli_args]
        )
        return all_jobs()[job](spark, **cli.get_job_arguments(options)).collect()

    custom_policy_rows = run_report(
        "--rating-cuts", "0.02", "0.04", "0.06", "0.08", "--loss-given-default", "1"
    )
    with pytest.raises(AssertionError):
        assert_same_rows(custom_policy_rows, run_report())


def test_cli_rejects_non_increasing_rating_cutoffs(spark, tiny_dir, capsys):
    cutoff_args = ["--proposed-rating-cuts", "0.1", "0.3", "0.3", "0.7"]
    assert (
        cli.main(["lending_policy_impact", "--input-dir", tiny_dir, *cutoff_args]) == 1
    )
    assert "Rating cuts must rise" in capsys.readouterr().err

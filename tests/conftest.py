"""Shared fixtures for the Spark session and test input folders."""

from __future__ import annotations

import os

import pytest

from riskloom.operators import lookup, ordering
from riskloom.session import build_session
from riskloom.sources.sinks import create_parameter_df
from tests.awkward_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset, adding missing values, duplicates, all-null columns and hot keys."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(small_dir, folder)
    return str(folder)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_parameter_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: many slices, no broadcast, hot key handling."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 40)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)

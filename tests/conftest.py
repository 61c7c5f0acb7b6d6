"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillwatch.plans.inputs import load_active_model
from tillwatch.sources.site import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose dependencies on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so groups are split across tasks as they would be on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the hot key threshold so small tables exercise the skew handling path."""
    monkeypatch.setattr("tillwatch.operators.skew.ROWS_PER_LANE", 2)


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    """Return the path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a sample dataset with enough fraud cases to evaluate a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write synthetic multi-file tables with hot keys, ties, boundary values and dirty data."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_data(tmp_path_factory):
    """Write synthetic tables with injected fraud cases and a few edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), **made_up.make_learnable_tables()
    )


@pytest.fixture(params=["sample_data", "learnable_data"])
def labelled_data(request):
    """Parametrize over the datasets suitable for measuring held-out accuracy."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request):
    """Parametrize over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write a dataset that is empty except for the saved models."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model(spark, empty_data):
    """Load the active synthetic model."""
    return load_active_model(spark, empty_data)


@pytest.fixture
def site(spark, tmp_path):
    """Create an empty deployment."""
    return Site(spark, tmp_path / "site")

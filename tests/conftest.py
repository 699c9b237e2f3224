"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from cohortloom.session import build_session
from tests.support.extracts import generate_edge_case_extracts, write_extracts
from tests.support.settings import SMALL_SEGMENTS_CONF, settings

pytest.register_assert_rewrite("tests.support.compare", "tests.support.fits")

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("cohortloom-tests", LOCAL_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Dataset of a few hundred patients, covering sparse tables, exact tests and models with no finite estimate."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset of a few thousand patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Edge-case extracts with ties, nulls, duplicates and skew (one patient has a third of the rows)."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def short_segments(spark):
    """Lower the segmentation thresholds so that small groups exercise the large-group code paths."""
    with settings(spark, SMALL_SEGMENTS_CONF):
        yield


@pytest.fixture(params=["whole groups", "short segments"])
def any_segments(request):
    """Run a test both with and without group segmentation."""
    if request.param == "short segments":
        request.getfixturevalue("short_segments")

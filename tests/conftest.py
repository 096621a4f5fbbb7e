"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from siltworks.session import build_session
from siltworks.sources.tables import SCHEMAS
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.helpers import connect_duckdb, write_tables

# Many tiny jobs run faster with the parallel garbage collector and a pre-sized heap and metaspace.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:InitialHeapSize=3g -XX:MetaspaceSize=512m"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="Tables on which jobs are compared with SQL: a folder in TEST_DATA_DIR, 'empty' or 'awkward-<seed>'.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or [
            "sf0.01",
            "awkward-1",
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark():
    """Provide a local Spark session with an unusual UTC offset to expose any dependence on the session time zone."""
    python_paths = [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, tables_root, tmp_path_factory):
    if request.param == "empty":
        return write_tables(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
        )
    if request.param.startswith("awkward-"):
        generator = EdgeCaseTableGenerator(int(request.param.removeprefix("awkward-")))
        return write_tables(
            tmp_path_factory.mktemp("awkward"),
            **{name: getattr(generator, name)() for name in SCHEMAS}
        )
    return str(tables_root / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def at_scale(settings):
    """Disable automatic broadcast joins and partition coalescing so small DataFrames behave like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from flagfall.plans.models.marts import Warehouse
from flagfall.plans.models.staging import stage_zones
from flagfall.session import create_local_session
from tests import datasets, rows


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="compare queries on this folder of TEST_DATA_DIR, or on 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--dataset", None) or ["awkward"]
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time to check that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dataset(request, data_root, tmp_path_factory):
    """Return a dataset folder. Defaults to the smallest dataset with edge-case rows added."""
    builders = {"awkward": datasets.write_awkward, "empty": datasets.write_empty}
    if request.param not in builders:
        return str(data_root / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    builders[request.param](data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def zones(spark):
    return stage_zones(rows.make_lookup_df(spark))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so small shuffles span several tasks, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Force every join to use the code path for inputs that are too large to broadcast."""
    monkeypatch.setattr("flagfall.operators.joins.MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the DataFrames checkpointed during a test, since the final plan omits their lineage."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs

import os

import pytest

from scorebook.operators.skew import TASK_ROWS_SETTING
from scorebook.session import create_session
from scorebook.warehouse.store import TableStore
from tests.support import invented
from tests.support.tables import write_tables
from tests.support.workers import Worker, run_in_workers

TESTS_PER_WORKER = 8

# Reduce fixed per-job and per-stream overhead, which would dominate on tables this small.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def pytest_addoption(parser):
    max_workers = min((os.cpu_count() or 1) // 2, 4)
    parser.addoption(
        "--workers", type=int, default=max_workers, help="the most processes to test in"
    )
    parser.addoption("--share", help="set by the first process for each of the others")


def pytest_configure(config):
    if share := config.getoption("--share"):
        config.option.workers = 1
        config.pluginmanager.register(Worker(config, share))


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session):
    num_workers = min(
        session.config.getoption("--workers"), len(session.items) // TESTS_PER_WORKER
    )
    if num_workers < 2 or session.testsfailed or session.config.option.collectonly:
        return None
    run_in_workers(session, num_workers)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SPARK_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties, dangling foreign keys and heavy skew."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **invented.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "the store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Force large-table code paths on small tables: disable broadcast joins and split hot keys."""
    configure(
        {
            TASK_ROWS_SETTING: 12,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request):
    """Realistic tables with default settings, then edge-case tables with large-table settings."""
    if request.param == "realistic":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")

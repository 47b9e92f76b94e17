from __future__ import annotations

import os
import uuid

import pytest
from gamereach.runtime import build_session
from gamereach.sources.tables import read_table
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gamereach-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for name, value in samples.LARGE_DATA_CONF.items():
        configure(name, value)


@pytest.fixture
def collect_counting_shuffled(spark):
    """Return a function that builds and collects a DataFrame, counting shuffle records written."""
    context = spark.sparkContext

    def measure_shuffle(build_df) -> tuple[list, int]:
        context.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        try:
            rows = build_df().collect()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        status = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return rows, sum(
            status.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
        )

    return measure_shuffle


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """Return the dataset with nulls and duplicate rows and keys, falling back to ``data_dir``."""
    path = os.path.join(os.path.dirname(data_dir), "odd")
    return path if os.path.isdir(path) else data_dir


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a folder of small tables with edge-case values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_games(spark, awkward_dir):
    return read_table(spark, awkward_dir, "games")

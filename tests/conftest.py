"""Shared fixtures. All tests use one Spark session, set to a non-UTC time zone to expose any dependence on it."""

import os
import uuid
from types import SimpleNamespace

import pytest

from fairsky.operators.partitioning import HOT_KEY_ROWS_SETTING
from fairsky.session import SHARED_DIR_SETTING, build_session
from fairsky.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data():
    """Return the directory of edge-case tables containing nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(get_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return get_data_dir("odd")


@pytest.fixture
def warehouse(spark):
    return Warehouse.for_one_run(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Force the large-data code paths by disabling auto-broadcast and lowering the hot key threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "3"})


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def work(spark):
    """Return a function that builds and collects a DataFrame, reporting its result and shuffled row count."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_shuffle(build_df):
        group = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", group)
        try:
            result = build_df().toArrow()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        stages = map(
            context._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
        return SimpleNamespace(
            result=result,
            shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
        )

    return measure_shuffle

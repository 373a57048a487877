import os

import hypothesis
import pytest

from callgram.session import build_session
from tests import odd_tables

# Every example triggers Spark jobs, so use a few large examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test, and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster execution on small data: many partitions, many Arrow batches and no auto-broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.shuffle.partitions": "5",
        }
    )


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), filled=["model_bundles"])


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work dir")

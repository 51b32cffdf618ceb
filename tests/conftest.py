import os

import pytest

from rowproof.session import get_session

LOCAL_SPARK_CONFIG = {
    # Retry failed tasks, as a cluster would.
    "spark.master": "local[*,2]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # On tiny tables, the JVM's optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(LOCAL_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session with partition coalescing and auto-broadcast joins disabled, to mimic plans for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)

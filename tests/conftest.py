import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from newsmill.session import ship_package


def pytest_collection_modifyitems(session, config, items):
    """Functions defined in test modules (stand-in models and the like) run
    inside Spark tasks, whose workers cannot import the test modules; ship
    them by value."""
    for module in {item.module for item in items}:
        cloudpickle.register_pickle_by_value(module)


def data_dir(name: str) -> str:
    """A dataset folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="newsmill-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="newsmill-case-")


def plain(value):
    """A comparable, hashable form of a collected value."""
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, plain(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    return value


def rows(df):
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)

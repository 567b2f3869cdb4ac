import os
from pathlib import Path

import pytest

from tallyward.session import build_session, settings
from tests.messy import DirtyDataGenerator
from tests.support import LARGE_TABLE_SETTINGS, write_clinic_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    """Yield a session that plans queries on the small test tables as if they were large."""
    session = spark.newSession()
    with settings(session, LARGE_TABLE_SETTINGS):
        yield session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def clinic() -> str:
    """Return the path to the mid-sized clinic dataset."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_clinic() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def messy_clinic(tmp_path_factory) -> str:
    return DirtyDataGenerator(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_clinic(tmp_path_factory) -> str:
    return write_clinic_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_clinic(tmp_path_factory):
    """Return a factory that writes the given records as clinic tables in a new folder."""
    return lambda **records: write_clinic_tables(
        tmp_path_factory.mktemp("clinic"), **records
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")

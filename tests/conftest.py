import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from cupcast.session import build_session
from cupcast.sources.literals import create_literal_table
from tests import datasets

# Makes small tables behave like large ones: several partitions, and no automatic broadcast.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def as_on_a_cluster(settings):
    with settings(CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def in_background():
    """Yield a thread pool's `submit`, since queries on small tables leave most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield pool.submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(spark):
    """Return a DataFrame factory taking a schema and rows. Single-column rows may be scalars."""

    def create_df(schema: str, rows):
        return create_literal_table(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = datasets.make_edge_case_tables() | datasets.make_late_tables()
    return datasets.write(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def staged(tmp_path_factory):
    """Return a function that writes dict rows to a staging folder. Omitted tables are empty."""
    return lambda **tables: datasets.write(tmp_path_factory.mktemp("staged"), tables)

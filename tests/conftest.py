"""Shared fixtures: a local Spark session and the input data directories."""

import contextlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skymart.session import build_session
from skymart.sources.files import Folder
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("skymart-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_before_commit(
    monkeypatch,
) -> Callable[..., contextlib.AbstractContextManager]:
    """Return a context manager that allows ``after`` commits, then fails the job between write and commit."""

    @contextlib.contextmanager
    def inject_commit_failure(after: int = 0) -> Iterator[None]:
        original_create_text = Folder.create_text
        allowed_commits = iter(range(after))

        def commit_or_fail(folder: Folder, name: str, text: str) -> None:
            if next(allowed_commits, None) is None:
                raise OSError("stopped by the test")
            original_create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", commit_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    """Return the path to a realistic dataset with 3,000 flights."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with 30,000 flights."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a realistic dataset with 300,000 flights, enough for model evaluation."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))

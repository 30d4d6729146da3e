import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from fadeaway.config import MODELS
from fadeaway.session import open_session
from tests.dirty_league import write_dirty_league

# The tests run many short queries, so the optimizing JIT compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def league(data_root, tmp_path_factory) -> str:
    """Path to the smallest league dataset plus edge-case rows, shuffled across several files per table."""
    data_dir = tmp_path_factory.mktemp("league")
    write_dirty_league(data_root / "sf0.001", data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def quick_models():
    """Small models for pipeline integration tests. Accuracy tests use the default settings."""
    return replace(
        MODELS, settings=replace(MODELS.settings, n_estimators=12)
    ).overriding(learning_rate=0.25)


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run named tasks concurrently and return their completed futures.

    Query planning dominates runtime on small datasets, so running jobs concurrently is much faster.
    """

    def run_concurrently(tasks: dict) -> dict:
        with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
            return {name: pool.submit(task) for name, task in tasks.items()}

    return run_concurrently


@pytest.fixture(scope="module")
def selected_names(request) -> list[str]:
    """Return the ``name`` parameter values of the selected tests in the requesting module."""
    callspecs = [
        item.callspec
        for item in request.session.items
        if item.module is request.module and "[" in item.name
    ]
    return sorted({callspec.params["name"] for callspec in callspecs})


@pytest.fixture
def setting(spark):
    """Override a Spark config value for the duration of a ``with`` block."""

    @contextmanager
    def override_conf(key, value):
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)

    return override_conf

from __future__ import annotations

import os
import re

import pytest

from storefront.session import build_session
from storefront.sources.folders import Folder
from tests.awkward import generate_edge_case_shop
from tests.tables import LARGE_DATA_CONF, DataFrameFactory, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a DST gap at midnight.
            "spark.sql.session.timeZone": "America/Havana",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(spark):
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_shop(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def with_settings(spark):
    """Provide a function that overrides Spark session settings until the test ends."""
    previous_settings = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            previous_settings.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(with_settings):
    with_settings(LARGE_DATA_CONF)


@pytest.fixture
def rows_given_to(monkeypatch):
    """``rows_given_to(module, name)`` records the input row count of each call to the function."""

    def install_spy(module, name: str, arg_index: int = 0) -> list[int]:
        original_func = getattr(module, name)
        row_counts = []

        def spy(*args):
            row_counts.append(args[arg_index].count())
            return original_func(*args)

        monkeypatch.setattr(module, name, spy)
        return row_counts

    return install_spy


@pytest.fixture
def labels_read(monkeypatch):
    """``labels_read(table_cls)`` records the labels of batches scanned by tables of that class."""

    def install_spy(table_cls: type) -> list[str]:
        original_scan, labels = table_cls._scan, []

        def spy(table, batches):
            labels.extend(batch.label for batch in batches)
            return original_scan(table, batches)

        monkeypatch.setattr(table_cls, "_scan", spy)
        return labels

    return install_spy


@pytest.fixture
def stop_at(monkeypatch):
    """``stop_at(pattern)`` makes the job fail once, just before it commits a matching write."""

    def inject_failure(pattern: str) -> None:
        original_mark = Folder.mark
        failure_pending = [True]

        def fail_once(folder: Folder, name: str) -> None:
            if re.search(pattern, folder.child(name)) and failure_pending:
                failure_pending.clear()
                raise InterruptedError("stopped by the test")
            original_mark(folder, name)

        monkeypatch.setattr(Folder, "mark", fail_once)

    return inject_failure

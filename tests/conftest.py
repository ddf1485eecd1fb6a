from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from skyledger.schemas import TableSpec
from skyledger.session import build_session
from skyledger.sources.table import Table
from tests.awkward_tables import write_edge_case_tables, write_sparse_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST and a large UTC offset to verify that results are independent of the session time zone.
    session = build_session(
        "skyledger-tests",
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data) -> str:
    """Return the directory of sample tables with extra nulls, duplicate rows and duplicate keys."""
    if not (test_data / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return str(test_data / "odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def patchy_dir(tmp_path_factory) -> str:
    return write_sparse_tables(tmp_path_factory.mktemp("patchy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by an indirect parameter, such as 'sample', 'awkward' or 'empty'."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def scratch_results(tmp_path, monkeypatch):
    """Yield a function that counts the test's intermediate results in the scratch directory.

    On teardown, check that another run's directory was not deleted.
    """
    other_run_dir = tmp_path / "scratch" / "intermediate-of-another-run"
    other_run_dir.mkdir(parents=True)
    monkeypatch.setattr(
        "skyledger.session._shared_dir", lambda _: str(other_run_dir.parent)
    )
    yield lambda: len(list(other_run_dir.parent.glob("intermediate-*"))) - 1
    assert other_run_dir.is_dir()


@pytest.fixture
def stopping_at(monkeypatch):
    """Inject a failure between writing and committing a step of the given table, and expect the job to raise."""

    @contextmanager
    def inject_failure(spec: TableSpec, after_steps: int = 0):
        original_publish = Table._publish

        def publish_or_fail(table: Table, **changes) -> None:
            if (
                table.spec is spec
                and "steps" in changes
                and len(table.commit.steps) >= after_steps
            ):
                raise OSError("simulated stop")
            original_publish(table, **changes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import odd_tables
from tillstar import Dataset, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a small local session with an unusual time zone to expose session time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = build_session(cores=3, settings=settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture
def odd(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("tiny"), odd_tables.MINIMAL_TABLES)


@pytest.fixture
def tiny(spark, tiny_dir) -> Dataset:
    return Dataset(spark, tiny_dir)


@pytest.fixture
def warehouse(spark, tiny, tmp_path) -> Warehouse:
    """Create a new warehouse populated from the `tiny` dataset."""
    new_warehouse = Warehouse(spark, tmp_path / "warehouse")
    new_warehouse.create(tiny)
    return new_warehouse

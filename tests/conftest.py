from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopstrata.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving time exposes any step that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to the smallest shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("odd_shop"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def shop_without_orders(tmp_path_factory) -> str:
    customers = [shops.customer("C1"), shops.customer("C2", signup=None)]
    incomplete = [
        shops.make_order("T1", "C1", None, "5.00"),
        shops.make_order("T2", None, "2024-01-01", "5.00"),
    ]
    return shops.write_shop(
        tmp_path_factory.mktemp("no_orders"),
        dim_customers=customers,
        raw_transactions=incomplete,
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

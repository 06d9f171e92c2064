"""Shared fixtures: one local SparkSession and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ordercraft.session import build_session
from ordercraft.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="ordercraft-tests-"))
    yield session
    session.stop()


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# A made-up order book for the tests: eight lines, five trips, four couriers.
FIXTURE_ROWS = {
    "order_lines": [
        (1, 201, 1, "", "", ts("2021-01-04 10:00:59")),
        (1, 201, 1, "", "", ts("2021-01-04 10:00:59")),
        (2, 202, 1, "2, 3", "1, 4", ts("2021-01-04 23:50:00")),
        (2, 202, 2, "3", "null", ts("2021-01-04 23:50:00")),
        (2, 202, 2, "null", None, ts("2021-01-04 23:50:00")),
        (3, 201, 2, " ", "1", ts("2021-01-06 10:30:00")),
        (4, 203, 3, "null", "null", ts("2021-01-09 18:00:00")),
        (6, 203, 1, "3", "3", ts("2021-01-10 12:00:00")),
    ],
    "trips": [
        (1, 1, "2021-01-04 10:10:00", "12km", "30 minutes", ""),
        (2, 1, "2021-01-05 01:05:00", "7.5 km", "9mins", None),
        (3, 2, "2021-01-06 10:45:30", "20", "100", "null"),
        (4, 2, "2021-01-09 18:20:00", "5km", "15 minute", "null"),
        (6, 2, "null", "null", "null", "Cancelled"),
    ],
    "couriers": [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 7)),
                 (4, dt.date(2021, 1, 10))],
    "products": [(1, "Meat"), (2, "Veg"), (3, "Plain")],
    "recipes": [(1, "1, 2, 3, 6"), (2, "3, 4, 5"), (3, "3")],
    "components": [(1, "Bacon"), (2, "Beef"), (3, "Cheese"), (4, "Mushroom"), (5, "Peppers"), (6, "Salami")],
    "ratings": [(1, 5, "quick", ts("2021-01-04 11:00:00")), (2, 2, None, ts("2021-01-05 02:00:00")),
                (3, 4, "fine", ts("2021-01-06 12:00:00"))],
    "prices": [(1, Decimal("12.00")), (2, Decimal("10.00"))],
    "component_costs": [(1, Decimal("0.50"), Decimal("1.50")), (3, Decimal("0.20"), None)],
    "delivery_quotes": [(1, 40), (2, 80), (3, None)],
}


@pytest.fixture(scope="session")
def fixture_dir(spark) -> str:
    """The small order book written as ``<folder>/<table>.parquet`` files."""
    folder = tempfile.mkdtemp(prefix="ordercraft-fixture-")
    for name, rows in FIXTURE_ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

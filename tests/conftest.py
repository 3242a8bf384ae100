"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from gatewind import build_session
from gatewind.sources.files import CHECKPOINT_SETTING
from tests.building import AIRPORT_ROWS, write_dataset
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that uses a time zone with DST and retries a failed task once."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the smallest sample dataset with the edge-case rows appended."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run_on(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Run a query on three airports and the given rows. Fact rows get unique flight numbers."""

    def run_query(
        query: Callable,
        flights: Iterable = (),
        weather: Iterable = (),
        mart: Iterable = (),
    ):
        fact_rows = [
            row | {"flight_number": str(index)} for index, row in enumerate(mart)
        ]
        rows_by_table = {
            "raw_flights": flights,
            "raw_weather": weather,
            "mart_departures": fact_rows,
        }
        return query(
            spark, write_dataset(tmp_path, {"airports": AIRPORT_ROWS, **rows_by_table})
        )

    return run_query


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of a test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins to simulate cluster-scale inputs that are too large to broadcast."""
    monkeypatch.setattr("gatewind.operators.sizing.BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffle"])
def each_join_strategy(request: pytest.FixtureRequest) -> None:
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")

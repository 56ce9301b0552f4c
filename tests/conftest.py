from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliolake.session import build_session
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import Scratch, temporary_results
from tests.builders import write_table
from tests.odd_tables import generate_edge_case_tables

# The tests run thousands of tiny plans, so fast JIT compilation (C1 only) matters more than peak optimization.
# Without its native library, Hadoop also spawns a process per local file, and vfork is the cheapest launch mechanism.
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy() -> Iterator[None]:
    with temporary_results():
        yield


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def new_lake(spark: SparkSession, tmp_path: Path) -> Callable[..., Lake]:
    def create_lake(**options) -> Lake:
        name = f"lake_{uuid.uuid4().hex}"
        return Lake(spark, str(tmp_path / f"a {name}"), table_name=name, **options)

    return create_lake


@pytest.fixture
def lake(new_lake: Callable[..., Lake]) -> Lake:
    return new_lake()


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    scratch_tables = Scratch(spark)
    yield scratch_tables
    scratch_tables.clear()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run every query on the sample and on empty tables",
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--thorough", default=False):
        for item in items:
            if item.get_closest_marker("thorough"):
                item.add_marker(pytest.mark.skip(reason="needs --thorough"))

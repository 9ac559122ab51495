"""Shared fixtures: a Spark session and a directory of synthetic tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cheatsift.models.training_data import Split
from cheatsift.operators.catalog import Catalog
from cheatsift.plans.game_data import GameData
from cheatsift.runtime import session_builder
from cheatsift.sources.raw import RawInputs
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a Spark session in a non-UTC time zone to catch results that depend on the zone."""
    session = (
        session_builder("cheatsift-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small inputs use all shuffle partitions, as large inputs would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def world() -> made_up.Tables:
    return made_up.world()


@pytest.fixture(scope="session")
def world_dir(world: made_up.Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("world"), world)


@pytest.fixture(scope="session")
def raw_inputs(
    world: made_up.Tables, tmp_path_factory: pytest.TempPathFactory
) -> RawInputs:
    return made_up.write_raw_files(tmp_path_factory.mktemp("raw"), world)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data(spark: SparkSession, world_dir: str) -> GameData:
    return GameData(spark, world_dir)


@pytest.fixture(scope="session")
def catalog(data: GameData) -> Catalog:
    return data.catalog


@pytest.fixture(scope="session")
def split(data: GameData) -> Split:
    return data.split()

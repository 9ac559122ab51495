"""Fixtures for empty tables and for exercising large-corpus code paths with small inputs."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cheatsift import runtime
from tests.llm.made_up import write_corpus


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python workers to three rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def nothing_fits_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"))

"""Test helpers for fault injection and other adverse conditions."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from cheatsift.sources.files import Folder


class SimulatedStorageError(OSError):
    """A storage failure injected by a test."""


@contextmanager
def failing_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` table commits. Later writes store their data but fail to commit."""
    original_create_json = Folder.create_json
    call_counter = count()

    def create_or_fail(folder: Folder, name: str, content: object) -> None:
        if next(call_counter) >= after:
            raise SimulatedStorageError("made-up outage")
        original_create_json(folder, name, content)

    with patch.object(Folder, "create_json", create_or_fail):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as happens when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Reduce the input split size so several tasks read each file, as they would a large one."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

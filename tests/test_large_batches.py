"""Tests that large batches scale by task count rather than task size and avoid extra shuffles."""

from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cheatsift.operators import skew
from cheatsift.sinks.dated_table import DatePartitionedTable
from cheatsift.streaming import monitors
from cheatsift.streaming.resends import ResendFilter
from tests.compare import assert_rows
from tests.made_up import LOGIN, line

NOON_MS = 1_456_833_600_000


@pytest.fixture
def untuned(spark) -> Iterator[None]:
    """Use a single shuffle partition and Spark's default size-based broadcast threshold."""
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def make_login_log(spark, start: int, end: int) -> DataFrame:
    """Build a synthetic log with one login at noon for each player ID in ``[start, end)``."""
    line_col = F.format_string(line("2016-03-01 12:00:00", LOGIN, "u%d"), "line_id")
    ids = spark.range(start, end).toDF("line_id")
    return ids.withColumns({"server": F.lit("realm1"), "line": line_col})


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_players_in_skewed_hour_are_split_across_partitions(
    spark, catalog, tmp_path, untuned
):
    job = monitors.HourlyOpCounts(spark, str(tmp_path), catalog)
    with patch.object(job._counted, "append", wraps=job._counted.append) as append_spy:
        job.apply(make_login_log(spark, 0, 700_000), 0)
    assert_rows(job.read(), [(NOON_MS, LOGIN, 700_000, 700_000)])
    assert max_partition_size(append_spy.call_args.args[1]) <= 500_000


def test_counted_players_are_not_broadcast(spark, catalog, tmp_path, untuned):
    job = monitors.HourlyOpCounts(spark, str(tmp_path), catalog)
    job.apply(make_login_log(spark, 0, 100), 0)
    with patch.object(
        monitors, "materialize", wraps=monitors.materialize
    ) as materialize_spy:
        job.apply(make_login_log(spark, 90, 120), 1)
    assert_rows(job.read(), [(NOON_MS, LOGIN, 130, 120)])
    changes_plan = plan(materialize_spy.call_args.args[0])
    assert "FileScan parquet" in changes_plan and "Broadcast" not in changes_plan


def test_clean_log_write_shuffles_once(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path))
    write = DataFrameWriter.parquet
    job.apply(make_login_log(spark, 0, 60_000), 0)
    resent = make_login_log(spark, 50_000, 70_000).withColumn(
        "line_id", F.col("line_id") + 1_000_000
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as write_spy:
        job.apply(make_login_log(spark, 60_000, 150_000).union(resent), 1)

    expected = make_login_log(spark, 0, 150_000).select("server", "line", "line_id")
    assert job.read().count() == 150_000 and expected.subtract(job.read()).isEmpty()
    assert [
        plan(call.args[0]._df).count("Exchange") for call in write_spy.call_args_list
    ] == [1]


def test_deduplicates_heavily_repeated_lines(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path))
    ids = spark.range(100, 100_100).toDF("line_id")
    job.apply(make_login_log(spark, 0, 2), 0)
    job.apply(
        ids.crossJoin(F.broadcast(make_login_log(spark, 1, 3).drop("line_id"))), 1
    )
    assert_rows(job.read().select("line_id"), [(0,), (1,), (100,)])


def test_deduplicates_against_unbucketed_clean_log(spark, tmp_path):
    ResendFilter(spark, f"{tmp_path}/with").apply(make_login_log(spark, 0, 10), 0)
    schema = "server string, line string, line_id bigint, shelf bigint, digest binary, d string"
    stored = DatePartitionedTable(spark, f"{tmp_path}/with/clean_log").read()
    DatePartitionedTable(spark, f"{tmp_path}/without/clean_log", schema).append(
        0, stored
    )

    job = ResendFilter(spark, f"{tmp_path}/without")
    job.apply(make_login_log(spark, 5, 15), 1)
    assert_rows(job.read().select("line_id"), [(n,) for n in range(15)])


def test_hot_key_is_preaggregated_before_range_partitioning(spark):
    key = F.when(F.col("id") < 1000, F.col("id") % 500)
    df = spark.range(200_000).select(key.alias("key"), F.lit(1).alias("n"), "id")
    repartition = type(df).repartitionByRange
    with patch.object(
        type(df), "repartitionByRange", autospec=True, side_effect=repartition
    ) as repartition_spy:
        reduced = skew.reduce_in_ranges(df, ["key"], n=F.sum, id=F.min)
    assert_rows(reduced, [(None, 199_000, 1000), *((n, 2, n) for n in range(500))])
    assert repartition_spy.call_args.args[0].count() == 1001

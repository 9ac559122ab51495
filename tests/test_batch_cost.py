"""Tests that streaming job I/O scales with the hourly batch, not the day's accumulated data."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cheatsift.sinks.dated_table import MAX_FOLDERS_PER_DATE, DatePartitionedTable
from cheatsift.streaming.monitors import BurstAlerts, HourlyOpCounts
from cheatsift.streaming.resends import ResendFilter
from cheatsift.streaming.sessions import LabelledFeatures, SessionTotals
from cheatsift.streaming.spells import ActivitySpells
from tests.made_up import LOGIN, LOGOUT, line, make_log_df

PLAYERS_PER_HOUR = 10


def feed_hour(spark, job, batch_id: int, hour: int, day: int = 1) -> None:
    """Apply a batch of login and logout events for ten players unique to ``hour``."""
    lines = [
        line(f"2016-03-0{day} {hour:02d}:{minute}:00", op, f"u{hour}-{n}")
        for n in range(PLAYERS_PER_HOUR)
        for minute, op in ((20, LOGIN), (40, LOGOUT))
    ]
    job.apply(make_log_df(spark, lines).selectExpr("*", "'realm1' AS server"), batch_id)


def count_rows_per_write(table_path: Path) -> list[int]:
    counts = Counter()
    for file in sorted(table_path.rglob("part-*.parquet")):
        counts[file.parent.parent] += pq.read_metadata(file).num_rows
    return list(counts.values())


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows Spark scans after partition pruning and data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def reads(monkeypatch) -> list[DataFrame]:
    """Record the DataFrame returned by every table read or lookup, in call order."""
    recorded_dfs = []
    for method_name in ("read", "lookup"):

        def record_read(
            *args, method=getattr(DatePartitionedTable, method_name)
        ) -> DataFrame:
            recorded_dfs.append(method(*args))
            return recorded_dfs[-1]

        monkeypatch.setattr(DatePartitionedTable, method_name, record_read)
    return recorded_dfs


def test_session_write_amplification_and_file_count_are_bounded(
    spark, catalog, tmp_path
):
    job = SessionTotals(spark, str(tmp_path), catalog)
    for hour in range(24):
        feed_hour(spark, job, hour, hour)
        assert len(job.read().inputFiles()) <= MAX_FOLDERS_PER_DATE

    row_counts = count_rows_per_write(tmp_path / "sessions")
    assert job.read().count() == 24 * PLAYERS_PER_HOUR
    assert (
        row_counts.count(PLAYERS_PER_HOUR) == 24
        and sum(row_counts) < 2.5 * 24 * PLAYERS_PER_HOUR
    )


@pytest.mark.parametrize(
    "job_class, tables",
    [(LabelledFeatures, ["ledger", "features"]), (ActivitySpells, ["spells"])],
)
def test_only_changed_keys_are_written(spark, catalog, tmp_path, job_class, tables):
    job = job_class(spark, str(tmp_path), catalog)
    for batch_id, hour in enumerate([8, 9, 10, 8]):
        feed_hour(spark, job, batch_id, hour)
    assert job.read().count() == 3 * PLAYERS_PER_HOUR
    assert all(
        count_rows_per_write(tmp_path / table) == [PLAYERS_PER_HOUR] * 4
        for table in tables
    )


@pytest.mark.parametrize("job_class", [HourlyOpCounts, BurstAlerts, ResendFilter])
def test_unaffected_hours_are_not_scanned(spark, catalog, tmp_path, reads, job_class):
    job_config = catalog.log_format if job_class is ResendFilter else catalog
    job = job_class(spark, str(tmp_path), job_config)
    for batch_id, hour in enumerate([8, 9, 10, 9]):
        reads.clear()
        feed_hour(spark, job, batch_id, hour)
    assert count_scanned_rows(reads[0]) == 2 * PLAYERS_PER_HOUR


def test_late_events_do_not_scan_later_activity_partitions(
    spark, catalog, tmp_path, reads
):
    job = ActivitySpells(spark, str(tmp_path), catalog)
    for batch_id, day in enumerate([1, 2, 5, 1]):
        feed_hour(spark, job, batch_id, 12, day)
    assert [Path(file).parent.name for file in reads[-1].inputFiles()] == [
        "d=2016-03-01"
    ]

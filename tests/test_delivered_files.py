"""Tests for batch and streaming ingestion of text directories, using synthetic files."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cheatsift.jobs.importing import ChangedFileError, import_raw_inputs, read_imported
from cheatsift.plans.features import labelled_features
from cheatsift.sources.delivered import stream_delivered
from cheatsift.sources.raw import RawInputs
from cheatsift.streaming.resends import ResendFilter
from cheatsift.streaming.text_intake import TextIntake
from tests import brute_force
from tests.compare import assert_rows
from tests.faults import failing_commit, small_splits
from tests.made_up import LOGIN, LOGOUT, line

MARCH_1_EPOCH_S = 1_456_790_400


def write(path: Path, content: str, changed_at: int = MARCH_1_EPOCH_S) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (changed_at, changed_at))
    return str(path)


def test_queries_run_on_imported_tables(spark, world, raw_inputs, tmp_path):
    import_raw_inputs(spark, raw_inputs, str(tmp_path))
    assert_rows(
        labelled_features(spark, str(tmp_path)), brute_force.labelled_rates(world)
    )


def test_imports_each_record_verbatim_exactly_once(spark, tmp_path):
    def import_and_count() -> list[int]:
        return [
            row.n_new_rows for row in import_raw_inputs(spark, inputs, out).collect()
        ]

    partitioned_path = tmp_path / "logs/server=a+b c%2F/landed=2016-03-02/0.txt"
    write(partitioned_path, "\ufeffone\r\n\rone\n\ufeffx")
    write(tmp_path / "logs/realm2/long.log", "".join(f"{n}\n" for n in range(1, 501)))
    inputs = RawInputs(
        str(tmp_path / "logs"),
        write(tmp_path / "ops.csv", '"1,2,"open\n,x\n 3,-1\n4, 5\n5,99999999999\n'),
        write(tmp_path / "list.csv", "2016-03-01, u1 ,spare\n\n"),
    )
    out = str(tmp_path / "tables")
    with small_splits(spark):
        assert import_and_count() == [504, 5, 2]
    assert import_and_count() == [0, 0, 0]
    write(tmp_path / "logs/realm3/new.log", "new")
    write(
        tmp_path / "list.csv",
        "2016-03-01, u1 ,spare\n\n2016-03-02,u2\n",
        MARCH_1_EPOCH_S + 60,
    )
    assert import_and_count() == [1, 0, 1]

    log = read_imported(spark, out, "game_log").orderBy("line_id")
    actual = log.select(
        "server", F.unix_seconds("landed_at") - MARCH_1_EPOCH_S, "position", "line"
    )
    assert actual.collect() == [
        *(("realm2", 0, n, str(n)) for n in range(1, 501)),
        *(
            ("a+b c/", 86_400, *row)
            for row in enumerate(["one", "", "one", "\ufeffx"], start=1)
        ),
        ("realm3", 0, 1, "new"),
    ]
    assert log.select("line_id").distinct().count() == 505
    lookup = read_imported(spark, out, "op_lookup").orderBy("line_no")[
        "op", "player_idx"
    ]
    assert lookup.collect() == [
        ('"1', 2),
        (None, None),
        (" 3", -1),
        ("4", None),
        ("5", None),
    ]
    entries = read_imported(spark, out, "plugin_list")
    assert_rows(
        entries.select("d", "player", F.unix_seconds("listed_at") - MARCH_1_EPOCH_S),
        [("2016-03-01", " u1 ", 0), (None, None, 0), ("2016-03-02", "u2", 60)],
    )

    write(tmp_path / "ops.csv", "1,2\n")
    with pytest.raises(ChangedFileError, match="ops.csv"):
        import_and_count()


def test_ingests_each_file_exactly_once_after_commit_failure(spark, catalog, tmp_path):
    login = line("2016-03-01 00:00:01", LOGIN, "u1")
    logout = line("2016-03-02 00:00:00", LOGOUT, "u1")
    write(tmp_path / "logs/realm1/a.log", f"{login}\n{login}\n\njunk\n{logout}\n")
    write(tmp_path / "logs/realm1/empty.log", "")
    stream = stream_delivered(spark, str(tmp_path / "logs"))
    job = TextIntake(spark, str(tmp_path / "out"), catalog)
    job.run(stream)

    write(tmp_path / "logs/server=realm1/landed=2016-03-09/b.log", f"junk\n{login}")
    write(tmp_path / "logs/realm2/ancient.log", "junk", changed_at=0)
    with failing_commit(after=1), pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        job.run(stream)
    job.run(stream)

    first_ms = (MARCH_1_EPOCH_S + 1) * 1000
    last_ms = (MARCH_1_EPOCH_S + 86_400) * 1000
    expected_file_stats = [
        ("realm1", "2016-03-01", 5, 3, 2, 2, first_ms, last_ms),
        ("realm1", "2016-03-09", 2, 1, 1, 1, first_ms, first_ms),
        ("realm2", "1970-01-01", 1, 0, 1, 0, None, None),
    ]
    assert_rows(job.read().drop("file"), expected_file_stats)
    source_positions = job.events().select(
        F.substring_index("file", "/", -1), "position"
    )
    assert_rows(
        source_positions, [("a.log", 1), ("a.log", 2), ("a.log", 5), ("b.log", 2)]
    )
    ids = [
        row.line_id
        for table in (job.events(), job.quarantine())
        for row in table.collect()
    ]
    assert len(ids) == len(set(ids)) == 8

    deduplicator = ResendFilter(spark, str(tmp_path / "clean"))
    deduplicator.run(stream)
    distinct = [("realm1", text) for text in (login, logout, "", "junk")] + [
        ("realm2", "junk")
    ]
    assert_rows(deduplicator.read().drop("line_id"), distinct)

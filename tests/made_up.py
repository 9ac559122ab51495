"""Small game datasets for tests. All data is synthetic, including deliberately malformed rows."""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cheatsift.runtime import create_local_df
from cheatsift.sources.raw import RawInputs

Tables = dict[str, list[tuple]]

LOGIN, LOGOUT = "5300030", "5300035"
ACTIONS = ["0410007", "5300040", "5300041", "5300042", "5300043", "5300044"]
PLAYER_INDEXES = {LOGIN: 1, LOGOUT: 1, **dict.fromkeys(ACTIONS, 2), "5399999": 1}
OPS = sorted(PLAYER_INDEXES)
SHARED_ACCOUNT = "shared"
UNLISTED_DATE = "2016-03-03"

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_LOOKUP = {"line_no": _LONG, "op": _TEXT, "player_idx": pa.int32()}
_ANSWER_KEY = dict.fromkeys(["run_stamp", "model", "player", "d"], _TEXT)
_COLUMNS = {
    "game_log": {"line_id": _LONG, "server": _TEXT, "landed_at": _TIME, "line": _TEXT},
    "op_lookup": _LOOKUP,
    "op_lookup_next": _LOOKUP,
    "plugin_list": {"d": _TEXT, "player": _TEXT, "listed_at": _TIME},
    "saved_features": {"example_id": _LONG, "line": _TEXT},
    "past_scores": {**_ANSWER_KEY, "score": _DOUBLE, "label": _DOUBLE},
    "past_predictions": {**_ANSWER_KEY, "prediction": _DOUBLE, "label": _DOUBLE},
}

_DATES = [datetime(2016, 2, 26) + timedelta(days=n) for n in range(7)]
_PLAYERS = [
    *(f"u{n}" for n in range(130)),
    "",
    "U1",
    "玩家",
    "ｕ1",
    "\U0001f3ae",
    'a"b',
    "\xa0u2",
]
_CHEATERS = set(_PLAYERS[:32])
_BOT_FARM_PLAYERS = _PLAYERS[:4]
_FAST_ACTION_INTERVALS_S = {"u5": 3}

_EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\tat game.Cell.tick(Cell.java:88)",
    "2016-03-01 10:00:00 SYSTEM|[9000001],u1",
    "2016-03-01 10:00:00 player|[5300040],m1,u1",
    "2016-03-01 10:00:00 PLAYER|[5300099],m1,u1",
    "2016-03-01 10:00:00 PLAYER|[53000401],m1,u1",
    "2016-03-01 10:00:00 PLAYER|[5300040]",
    "2016-03-01 10:00:00 PLAYER|[5300040],m1,,,",
    "2016-03-01 10:00:00 PLAYER|[5300040],m1,\t u40 ,[tag]",
    "2016-03-01 10:00:00 PLAYER|[5300040],m1,u41\u2028,more",
    "2016-03-01 10:00:00.250 PLAYER|[5300041],[tag],m1,u42",
    "2016-03-01 23:59:60 PLAYER|[5300041],m1,u43",
    "2016-03-01 10:00:00 PLAYER|[5300040],m1,u44," + "x|" * 30_000,
    "2015-03-01 10:00:00 LOGIN|[5300030],u1",
    "2016/03/01 10:00:00 LOGIN|[5300030],u1",
    " 2016-03-01 10:00:00 LOGIN|[5300030],u1",
    "\ufeff2016-03-01 10:00:00 LOGIN|[5300030],u1",
    "2016-02-30 10:00:00 LOGIN|[5300030],u50",
    "2016-02-30 24:30:00 LOGIN|[5300035],u50",
    "2016-13-01 10:00:00 LOGIN|[5300030],u51",
    "2016-03-01 10:00:00 LOGIN|[5300030],blink",
    "2016-03-01 10:00:00 LOGIN|[5300035],blink",
    "2016-03-01 01:00:00 LOGIN|[5300035],backwards",
    "2016-03-01 23:00:00 LOGIN|[5300030],backwards",
    "2016-03-01 12:00:00 PLAYER|[5300042],m1,ghost",
]
_EDGE_CASE_FEATURE_LINES = [None, "", "# note", "1", " 0  2:1e-3\t"]
_EDGE_CASE_FEATURE_LINES += ["-1.0 1:1", "1 0:1", "1 2:1 1:1", "1 3:"]


def line(event_time: datetime | str, op: str, player: str) -> str:
    """Return a well-formed log line."""
    if op in (LOGIN, LOGOUT):
        return f"{event_time} [INFO] gate LOGIN|[{op}],{player},pc"
    return f"{event_time} [INFO] cell8 PLAYER|[{op}],m1,{player},28:32"


def make_log_df(spark: SparkSession, lines: list[str | None]) -> DataFrame:
    """Create a log DataFrame from ``lines``, with ``line_id`` starting at 0."""
    return create_local_df(spark, enumerate(lines), "line_id bigint, line string")


def world(seed: int = 7) -> Tables:
    """Generate a week of data: cheaters, a bot farm, a shared account, late and duplicate lines.

    The plugin list omits some cheaters and has no valid entries for the last date.
    """
    rng = random.Random(seed)
    log_records, plugin_entries = [], []
    for day in _DATES:
        for player in [*_PLAYERS, *[SHARED_ACCOUNT] * 45]:
            if player in _BOT_FARM_PLAYERS or rng.random() < 0.75:
                log_records += _generate_visit_records(rng, player, day)
                if player in _CHEATERS and day != _DATES[-1] and rng.random() < 0.85:
                    plugin_entries.append(
                        (f"{day:%Y-%m-%d}", player, day + timedelta(rng.uniform(1, 14)))
                    )
    log_records += [
        ("realm1", _DATES[4], raw_line) for raw_line in _EDGE_CASE_LINES * 2
    ]
    rng.shuffle(log_records)

    edge_case_entries = [
        (None, "u60"),
        ("2016-03-03", None),
        ("2016/03/01", "u61"),
        ("2016-03-01", " u62"),
    ]
    edge_case_entries += [
        ("2016-02-30", "u50"),
        ("2016-03-01", "nobody"),
        ("2016-03-01", "backwards"),
    ]
    lookup = [
        (LOGIN, 3),
        *PLAYER_INDEXES.items(),
        (LOGOUT, -1),
        (LOGIN, None),
        (None, 1),
    ]
    next_lookup = [
        *(entry for entry in lookup if entry[0] != "5300044"),
        ("5300099", 2),
        ("12", 0),
    ]
    return {
        "game_log": [(n, *row) for n, row in enumerate(log_records)],
        "op_lookup": [(n, *entry) for n, entry in enumerate(lookup)],
        "op_lookup_next": [(n, *entry) for n, entry in enumerate(next_lookup)],
        "plugin_list": [
            *plugin_entries,
            *plugin_entries[:5],
            *((d, player, _DATES[-1]) for d, player, _ in plugin_entries[5:10]),
            *((*entry, _DATES[-1]) for entry in edge_case_entries),
        ],
        "saved_features": list(
            enumerate([*_generate_feature_lines(rng), *_EDGE_CASE_FEATURE_LINES])
        ),
        "past_scores": _generate_past_model_outputs(
            rng, ["svm", "logistic", "other"], hard=False
        ),
        "past_predictions": _generate_past_model_outputs(
            rng, ["tree", "bayes", "forest", "svm"], hard=True
        ),
    }


def _generate_actions(rng: random.Random, is_cheater: bool) -> list[str]:
    manual_actions = rng.choices(ACTIONS, [1, 1, 1, 4, 4, 4], k=rng.randint(4, 12))
    return (
        ACTIONS[:3] * rng.randint(4, 9) + manual_actions[:2]
        if is_cheater
        else manual_actions
    )


def _generate_visit_records(
    rng: random.Random, player: str, day: datetime
) -> Iterator[tuple]:
    """Yield ``(server, landed_at, line)`` records for one session, which may span midnight."""
    is_cheater = player in _CHEATERS
    server = "realm1" if player in _BOT_FARM_PLAYERS else f"realm{rng.randint(1, 3)}"
    max_start_s = 80_000 if player == SHARED_ACCOUNT else 86_399
    event_time = day + timedelta(
        seconds=36_000 if player in _BOT_FARM_PLAYERS else rng.randint(0, max_start_s)
    )
    for op in [LOGIN, *_generate_actions(rng, is_cheater), LOGOUT]:
        ingestion_lag = timedelta(
            hours=rng.uniform(3, 72) if rng.random() < 0.05 else rng.random()
        )
        for attempt in range(
            2 if player != SHARED_ACCOUNT and rng.random() < 0.01 else 1
        ):
            yield server, event_time + ingestion_lag + timedelta(days=attempt), line(
                event_time, op, player
            )
        event_time += timedelta(
            seconds=(
                _FAST_ACTION_INTERVALS_S.get(player, 10)
                if is_cheater
                else rng.randint(0, 400)
            )
        )


def _generate_feature_lines(rng: random.Random) -> Iterator[str]:
    for _ in range(300):
        is_cheater = rng.random() < 0.3
        ops, hours = [LOGIN, LOGOUT, *_generate_actions(rng, is_cheater)], rng.uniform(
            0.2, 3
        )
        include_zeros = rng.random() < 0.8
        features = [
            f"{index}:{ops.count(op) / hours}"
            for index, op in enumerate(OPS, start=1)
            if include_zeros or op in ops
        ]
        yield " ".join(["0.0" if is_cheater else "1.0", *features])


def _generate_past_model_outputs(
    rng: random.Random, models: list[str], hard: bool
) -> list[tuple]:
    """Generate model outputs with ties, missing values and duplicates.

    No player is labelled as a plugin user in the last run.
    """
    rows = []
    for run_stamp in ("20160201000000", "20160208000000", "20160215000000"):
        for model in models:
            for n, player in enumerate(_PLAYERS):
                label = 0.0 if player in _CHEATERS and run_stamp < "20160215" else 1.0
                output = round(rng.gauss(0.25 + label / 2, 0.3), 1 if n % 2 else 6)
                output = float(output > 0.5) if hard else output
                if rng.random() < 0.1:
                    output = rng.choice([None, math.nan, math.inf, -0.0, 1.0, 2.0])
                if rng.random() < 0.05:
                    label = rng.choice([None, math.nan, 2.0])
                rows.append(
                    (run_stamp, model, player, f"2016-01-0{1 + n % 3}", output, label)
                )
    return rows + rows[::9]


def write_parquet(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    schema = pa.schema(_COLUMNS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in _COLUMNS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_raw_files(data_dir: Path, tables: Tables) -> RawInputs:
    """Write the log as three text files and both lookup tables as CSV with an extra column."""

    def write_lines(path: Path, lines: list[str]) -> str:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
        return str(path)

    def format_csv_row(*fields: object) -> str:
        return ",".join(
            "" if field is None else str(field) for field in (*fields, "spare")
        )

    lines = [row[-1] or "" for row in tables["game_log"]]
    for part in range(3):
        write_lines(data_dir / "logs" / f"{part}.log", ["log opened", *lines[part::3]])
    return RawInputs(
        str(data_dir / "logs"),
        write_lines(
            data_dir / "ops.csv",
            [format_csv_row(*row[1:]) for row in tables["op_lookup"]],
        ),
        write_lines(
            data_dir / "list.csv",
            [format_csv_row(*row[:2]) for row in tables["plugin_list"]],
        ),
    )

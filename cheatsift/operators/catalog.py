"""Catalog of tracked operations, mapping each op to its player field index and feature slot."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cheatsift.conventions import DEFAULT_LOG_FORMAT, LogFormat
from cheatsift.operators.ordered import with_position
from cheatsift.runtime import create_local_df, materialize

logger = logging.getLogger(__name__)

MAX_BROADCAST_OPS = 100_000

_OPS_PER_MESSAGE = 1000
_SCHEMA = "op string, player_idx int, slot int, n_rows bigint"


@dataclass(frozen=True)
class Catalog:
    """``table`` has one row per op: ``op``, ``player_idx``, ``slot`` and ``n_rows``."""

    table: DataFrame
    width: int
    log_format: LogFormat

    @cached_property
    def ops(self) -> list[str]:
        """The op codes in slot order. The list has the same length as a feature vector."""
        return sorted(row.op for row in self.table.select("op").collect())

    def hint(self, per_op: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per op, unless the catalog is too large."""
        return F.broadcast(per_op) if self.width <= MAX_BROADCAST_OPS else per_op

    def name_slots(
        self, rows: DataFrame, slot: str = "slot", op: str = "op"
    ) -> DataFrame:
        """Add the op code for each row's slot."""
        slot_names = self.table.select(F.col("slot").alias(slot), F.col("op").alias(op))
        return rows.join(self.hint(slot_names), slot)


def build_catalog_table(lookup: DataFrame) -> DataFrame:
    """Return one row per tracked op, with 0-based slots assigned in ascending op order."""
    tracked = _deduplicate_lookup(lookup).where(F.col("n_rows") > 0)
    slot = (F.col("position") - 1).cast("int").alias("slot")
    return with_position(tracked, ["op"]).select("op", "player_idx", slot, "n_rows")


def load_catalog(
    lookup: DataFrame, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> Catalog:
    """Build a catalog from a lookup (``line_no``, ``op``, ``player_idx``) and log any issues."""
    entries = _deduplicate_lookup(lookup).take(MAX_BROADCAST_OPS + 1)
    if len(entries) <= MAX_BROADCAST_OPS:
        tracked = sorted(
            (entry for entry in entries if entry.n_rows), key=lambda entry: entry.op
        )
        rows = [(e.op, e.player_idx, slot, e.n_rows) for slot, e in enumerate(tracked)]
        catalog = Catalog(
            create_local_df(lookup.sparkSession, rows, _SCHEMA), len(rows), log_format
        )
    else:
        table = materialize(build_catalog_table(lookup))
        catalog = Catalog(table, table.count(), log_format)
        is_required = F.col("op").isin(log_format.login_op, log_format.logout_op)
        to_check = _deduplicate_lookup(lookup).where(
            is_required | (F.col("n_ignored") > 0) | F.col("conflicting")
        )
        entries = to_check.toLocalIterator()
    _log_lookup_issues(iter(entries), log_format)
    return catalog


def _deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Keep the last valid index per op. A valid row has an op and a non-negative index."""
    valid_index = "if(op IS NOT NULL AND player_idx >= 0, player_idx, NULL)"
    return lookup.groupBy("op").agg(
        F.expr(
            f"max_by(player_idx, line_no) FILTER (WHERE {valid_index} IS NOT NULL) AS player_idx"
        ),
        F.expr(f"count({valid_index}) AS n_rows"),
        F.expr(f"count_if({valid_index} IS NULL) AS n_ignored"),
        F.expr(f"min({valid_index}) != max({valid_index}) AS conflicting"),
    )


def _log_lookup_issues(entries: Iterator[Row], log_format: LogFormat) -> None:
    """Log ignored rows and conflicting indexes in batches, then any missing login or logout op."""
    missing = {log_format.login_op, log_format.logout_op}
    while batch := list(islice(entries, _OPS_PER_MESSAGE)):
        if ignored := {entry.op: entry.n_ignored for entry in batch if entry.n_ignored}:
            logger.warning(
                "Ignored lookup rows without an op or a usable index: %s", ignored
            )
        if conflicting := sorted(entry.op for entry in batch if entry.conflicting):
            logger.warning(
                "Ops listed with conflicting indexes; the last row wins: %s",
                conflicting,
            )
        missing -= {entry.op for entry in batch if entry.n_rows}
    if missing:
        message = "No session is usable: the catalog lacks login or logout op %s"
        logger.warning(message, sorted(missing))

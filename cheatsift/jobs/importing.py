"""Ingest raw logs and the two CSV lookups into the tables used by the built-in queries.

Each import atomically adds one partition to a table::

    <table>.parquet/import=<number>/                 rows, with their source file and position
    <table>.parquet/import=<number>/_meta/receipts/  import state: size and record count per file

Imports are incremental: they pick up new files and appended lines, and skip files whose size is
unchanged without opening them. A file that has shrunk was modified in place and is rejected.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import run_concurrently, create_local_df, materialize
from cheatsift.sources.delivered import number_records, read_delivered
from cheatsift.sources.files import Folder
from cheatsift.sources.raw import RawInputs
from cheatsift.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

_IMPORT_STATE_SCHEMA = "file string, known_bytes bigint, n_known bigint, last_id bigint"


class ChangedFileError(ValueError):
    """Raised when a source file no longer contains the data previously imported from it."""


def import_raw_inputs(
    spark: SparkSession, inputs: RawInputs, data_dir: str
) -> DataFrame:
    """Append one row per new record to ``game_log``, ``op_lookup`` and ``plugin_list``.

    CSV lines are split on commas and fields are kept verbatim, including quotes. Empty fields and
    non-integer indexes become null. Returns one row per ``table`` with its ``n_new_rows``.
    """
    sources = [
        ("game_log", inputs.logs, _log_columns),
        ("op_lookup", inputs.op_lookup, _lookup_columns),
        ("plugin_list", inputs.plugin_list, _plugin_list_columns),
    ]

    def import_source(
        source: tuple[str, str, Callable[[], list[Column]]],
    ) -> tuple[str, int]:
        name, path, get_columns = source
        return name, _import_files(
            spark, path, f"{data_dir}/{name}.parquet", get_columns()
        )

    return create_local_df(
        spark,
        run_concurrently(spark, import_source, sources),
        "table string, n_new_rows bigint",
    )


def read_imported(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an imported table, including each row's source ``file`` and ``position`` in it."""
    schema = f"{SCHEMAS[name]}, file string, position bigint"
    return (
        spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").drop("import")
    )


def _csv_field(index: int) -> Column:
    return F.nullif(F.get(F.split("line", ",", 3), index), F.lit(""))


def _log_columns() -> list[Column]:
    return [F.col(name) for name in ("line_id", "server", "landed_at", "line")]


def _lookup_columns() -> list[Column]:
    player_idx = F.when(
        _csv_field(1).rlike(r"\A[+-]?[0-9]+\z"), _csv_field(1)
    ).try_cast("int")
    names = ("line_no", "op", "player_idx", "remark")
    values = (F.col("line_id"), _csv_field(0), player_idx, _csv_field(2))
    return [value.alias(name) for value, name in zip(values, names)]


def _plugin_list_columns() -> list[Column]:
    return [
        _csv_field(0).alias("d"),
        _csv_field(1).alias("player"),
        F.col("landed_at").alias("listed_at"),
    ]


def _import_files(
    spark: SparkSession, path: str, table_dir: str, columns: list[Column]
) -> int:
    table = Folder(spark, table_dir)
    table.create_folder(".")
    n_imports = len(table.names("import=*"))
    state = create_local_df(spark, [], _IMPORT_STATE_SCHEMA)
    if n_imports:
        state = spark.read.schema(_IMPORT_STATE_SCHEMA).parquet(
            f"{table_dir}/import=*/_meta/receipts"
        )

    records, new_state = _read_new_records(spark, path, state)
    n_read = new_state.agg(F.sum("n_new")).first()[0] or 0
    if not n_read:
        return 0

    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    records.select(*columns, "file", "position").write.parquet(
        f"{table_dir}/{staging_dir}"
    )
    if (
        n_written := spark.read.parquet(f"{table_dir}/{staging_dir}").count()
    ) != n_read:
        raise RuntimeError(
            f"{n_read} records were read from {path}, but {n_written} were stored"
        )
    new_state.drop("n_new").write.parquet(f"{table_dir}/{staging_dir}/_meta/receipts")
    table.publish(staging_dir, f"import={n_imports + 1}")
    logger.info("Imported %d records from %s.", n_read, path)
    return n_read


def _read_new_records(
    spark: SparkSession, path: str, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return records not covered by ``state``, and the new per-file state with ``n_new`` counts."""
    state = state.groupBy("file").agg(
        *(F.max(name).alias(name) for name in state.columns[1:])
    )
    # Safe to collect: this is no larger than the file listing Spark already keeps on the driver.
    file_states = state.collect()
    file_version = F.concat_ws(
        " ", "_metadata.file_path", F.col("_metadata.file_size").cast("string")
    )
    is_unchanged = file_version.isin(
        [f"{row.file} {row.known_bytes}" for row in file_states]
    )
    next_id = max((row.last_id for row in file_states), default=0) + 1

    records = number_records(read_delivered(spark, path, skip=is_unchanged), next_id)
    records = join_lookup(records, state, ["file"], "left")
    is_new = F.col("position") > F.zeroifnull("n_known")
    new_state = materialize(
        records.groupBy("file").agg(
            F.max("file_bytes").alias("known_bytes"),
            F.count("*").alias("n_known"),
            F.max("line_id").alias("last_id"),
            F.count_if(is_new).alias("n_new"),
            F.bool_or(F.col("file_bytes") < F.col("known_bytes")).alias("shrunk"),
        )
    )
    if truncated := new_state.where("shrunk").first():
        raise ChangedFileError(
            f"{truncated.file} has shrunk; import it into a new folder"
        )
    return records.where(is_new), new_state.drop("shrunk")

"""Schemas and readers for the Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cheatsift.conventions import DEFAULT_LOG_FORMAT, LogFormat

# Timestamps are stored in UTC and read as instants, independent of the session time zone.
SCHEMAS = {
    "game_log": "line_id bigint, server string, landed_at timestamp_ltz, line string",
    "op_lookup": "line_no bigint, op string, player_idx int, remark string",
    "op_lookup_next": "line_no bigint, op string, player_idx int, remark string",
    "plugin_list": "d string, player string, listed_at timestamp_ltz",
    "saved_features": "example_id bigint, line string",
    "past_scores": (
        "run_stamp string, model string, player string, d string, score double, label double"
    ),
    "past_predictions": (
        "run_stamp string, model string, player string, d string, prediction double, label double"
    ),
}


@dataclass(frozen=True)
class DataFolder:
    """A directory of tables and the format of its log."""

    path: str
    log_format: LogFormat = DEFAULT_LOG_FORMAT

    @classmethod
    def of(cls, data_dir: "DataDir") -> "DataFolder":
        """Coerce ``data_dir`` to a DataFolder, using the default log format for a plain path."""
        return data_dir if isinstance(data_dir, cls) else cls(data_dir)


DataDir = str | DataFolder


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read the table from the file or directory ``<data_dir>/<name>.parquet``."""
    path = f"{DataFolder.of(data_dir).path}/{name}.parquet"
    columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(columns)


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of table ``name``."""
    return (
        create_stream_reader(spark, max_files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(landing_dir)
    )


def create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that accepts files of any age. Spark's default skips those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader

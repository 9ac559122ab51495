"""Readers for raw inputs: server logs, manually maintained CSV files and LibSVM text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Use a null marker that never occurs, so missing fields are null while "" stays an empty string.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "nullValue": "\x00"}


@dataclass(frozen=True)
class RawInputs:
    """Paths to the logs and the two CSV lookups. Each may be a file or a directory."""

    logs: str
    op_lookup: str
    plugin_list: str


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read log text into a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_op_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``op,player_idx`` records, with a ``line_no`` sort key for file order.

    Each line is one record, even if it has an unclosed quote. Extra fields are ignored, and a
    non-numeric index becomes null. Files are ordered by name.
    """
    split_cols = ["_metadata.file_path", "_metadata.file_block_start"]
    line_no = F.struct(*split_cols, F.monotonically_increasing_id().alias("record"))
    fields = F.from_csv("value", "op string, player_idx string", _CSV_OPTIONS)
    records = spark.read.text(path).select(
        line_no.alias("line_no"), fields.alias("fields")
    )
    player_idx = F.col("fields.player_idx").try_cast("int").alias("player_idx")
    return records.select("line_no", "fields.op", player_idx)


def read_plugin_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``d,player`` records, ignoring extra fields."""
    return spark.read.csv(path, "d string, player string", **_CSV_OPTIONS)


def read_libsvm_text(spark: SparkSession, path: str) -> DataFrame:
    """Read LibSVM text as ``example_id`` and the unparsed ``line``.

    Spark's built-in LibSVM reader fails on the first malformed line, so parsing is a separate step.
    The ID is a hash of the line, so it is independent of file names and sizes and keeps duplicate
    lines on the same side of the train/test split.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.xxhash64("value").alias("example_id"), F.col("value").alias("line")
    )

"""Read delivered text files, attaching source file metadata to each record.

Records are delimited by LF, CR or CRLF, and a file's leading byte-order mark is dropped. ``server``
comes from a ``server=<name>`` directory in the path, falling back to the parent directory's name.
``landed_at`` comes from a ``landed=<UTC date or time>`` directory, falling back to the file's
modification time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cheatsift.operators.ordered import with_running_totals
from cheatsift.operators.skew import join_lookup
from cheatsift.runtime import materialize
from cheatsift.sources.tables import create_stream_reader

# The placeholder that Spark and Hive use for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPLIT_KEY = ["file", "split_start"]


def read_delivered(
    spark: SparkSession, path: str, skip: Column | None = None
) -> DataFrame:
    """Recursively read the records under ``path`` as input for :func:`number_records`.

    ``skip`` is a predicate on ``_metadata``. Matching files are pruned without being opened.
    """
    records = spark.read.text(path, recursiveFileLookup=True)
    return _with_file_metadata(records if skip is None else records.where(~skip))


def stream_delivered(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from files arriving under ``path`` as log input for any streaming job."""
    return _with_file_metadata(
        create_stream_reader(spark, max_files_per_batch).text(
            path, recursiveFileLookup=True
        )
    )


def number_records(records: DataFrame, first_id: int) -> DataFrame:
    """Return each ``line`` with ``line_id``, ``position``, ``server``, ``landed_at`` and ``file``.

    IDs are sequential from ``first_id`` across files in path order, and positions start at 1 in
    each file. Records are not shuffled: offsets come from running totals of per-split row counts.
    """
    # The generated IDs depend on how the files are split, so materialize them to keep them stable.
    records = materialize(records.withColumn("serial", F.monotonically_increasing_id()))
    splits = records.groupBy(*_SPLIT_KEY, "changed_at").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    file_running_count = F.sum("n").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    base_offset = -F.col("n") - F.col("first")
    split_metadata = with_running_totals(splits, [], _SPLIT_KEY, ["n"]).select(
        *_SPLIT_KEY,
        (F.col("n_running") + base_offset + first_id).alias("id_shift"),
        (file_running_count + base_offset + 1).alias("position_shift"),
        _server_column().alias("server"),
        _landed_at_column().alias("landed_at"),
    )
    return join_lookup(records, split_metadata, _SPLIT_KEY).select(
        (F.col("serial") + F.col("id_shift")).alias("line_id"),
        (F.col("serial") + F.col("position_shift")).alias("position"),
        *("server", "landed_at", "line", "file", "file_bytes"),
    )


def _with_file_metadata(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS changed_at",
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _extract_partition_value(name: str) -> Column:
    """Extract the path's last ``<name>=<value>`` value, undoing both URI and partition escaping."""
    encoded = F.nullif(F.regexp_extract("file", f".*/{name}=([^/]+)/", 1), F.lit(""))
    return F.when(encoded == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _url_decode(_url_decode(encoded))
    )


def _server_column() -> Column:
    parent_dir = F.regexp_extract("file", "([^/]*)/[^/]*$", 1)
    return F.coalesce(_extract_partition_value("server"), _url_decode(parent_dir))


def _landed_at_column() -> Column:
    partition_timestamp = (
        _extract_partition_value("landed").try_cast("timestamp_ntz").cast("string")
    )
    return F.coalesce(
        F.concat(partition_timestamp, F.lit("Z")).try_cast("timestamp_ltz"),
        "changed_at",
    )

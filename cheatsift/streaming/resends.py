"""Deduplicate log lines that servers resend."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.conventions import DEFAULT_LOG_FORMAT, LogFormat
from cheatsift.functions import log_line
from cheatsift.functions.scalars import isin_numbers
from cheatsift.operators.skew import reduce_in_ranges
from cheatsift.runtime import union_all
from cheatsift.sinks.dated_table import DatePartitionedTable
from cheatsift.streaming.base import MergeJob, with_line_ids

_SCHEMA = "server string, line string, line_id bigint, shelf bigint, bucket int, digest binary, d string"
_BUCKETS, _UNDATED_PARTITIONS = 4096, 8


class ResendFilter(MergeJob):
    """Appends log lines to ``clean_log``, deduplicated by server and line.

    The output table also serves as the deduplication state. Duplicates share a ``shelf``, a pruning
    key derived from the timestamp's hour, or from a hash bucket if there is no timestamp. A batch
    reads only rows with matching ``shelf`` values, however old, and loads just their bucket and
    128-bit digest. Incoming text is shuffled once: the task that deduplicates a range of buckets
    also writes its new lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        log_format: LogFormat = DEFAULT_LOG_FORMAT,
    ) -> None:
        super().__init__(spark, out_dir)
        self._clean_log = DatePartitionedTable(
            spark, f"{out_dir}/clean_log", _SCHEMA, order=["shelf"]
        )
        self._year = log_format.year

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = self._place()
        lines = with_line_ids(batch_df, batch_id).where(F.col("line").isNotNull())
        lines = lines.select("server", "line", "line_id").withColumns(key_cols)
        pruning_keys = lines.select("d", "shelf").distinct().collect()
        pruning_filter = isin_numbers("shelf", (row.shelf for row in pruning_keys))
        existing = self._clean_log.read({row.d for row in pruning_keys}, pruning_filter)

        # Recompute the keys from the line text for rows that were stored without a bucket.
        missing_bucket = F.col("bucket").isNull()
        existing = existing.where(~missing_bucket).unionByName(
            existing.where(missing_bucket).withColumns(key_cols)
        )
        existing_digests = existing.select(
            *key_cols, "digest", F.lit(False).alias("new")
        )
        combined = union_all([lines.withColumn("new", F.lit(True)), existing_digests])

        hash_input = F.concat_ws(
            ":", F.length("server").cast("string"), "server", "line"
        )
        digest = F.coalesce(
            "digest", F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))
        )
        reducers = {"server": F.min, "line": F.min, "line_id": F.min, "new": F.bool_and}
        deduplicated = reduce_in_ranges(
            combined, list(key_cols), digest.alias("digest"), **reducers
        )
        self._clean_log.append(batch_id, deduplicated.where("new"), rebalance=False)

    def read(self) -> DataFrame:
        return self._clean_log.read().select("server", "line", "line_id")

    def _place(self) -> dict[str, Column]:
        has_timestamp = log_line.has_timestamp(self._year)
        bucket = F.pmod(F.xxhash64("server", "line"), F.lit(_BUCKETS)).cast("int")
        undated_partition = F.format_string("undated-%d", bucket % _UNDATED_PARTITIONS)
        hour = F.floor(log_line.timestamp_number() / 10_000)
        return {
            "d": F.when(has_timestamp, log_line.date_text()).otherwise(
                undated_partition
            ),
            "shelf": F.when(has_timestamp, hour).otherwise(-1 - bucket),
            "bucket": bucket,
        }

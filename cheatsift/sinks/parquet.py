"""Parquet outputs that each run overwrites in full."""

from pyspark.sql import DataFrame

from cheatsift.sinks.ownership import create_overwrite_writer


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous run's output, and read it back.

    There is no shuffle, so a skewed output partition is still written by all tasks.
    """
    create_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

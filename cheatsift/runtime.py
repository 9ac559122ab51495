"""Spark session helpers: shared scratch space, checkpoints and size-checked broadcasts."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

logger = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 2**20
_SLOT_BYTES = 8
_HASH_ENTRY_BYTES = 32

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "cheatsift") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Auto-broadcast only on AQE runtime statistics, never on planner size estimates.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Parsing a megabyte of compressed logs costs far more than opening a file.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Micro-batches and model fits repeat their plans, and should reuse the compiled code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def _shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temp dir."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cheatsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, and log it so the output can be found."""
    path = f"{_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    logger.info("Writing %s to %s", name, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but as compact Parquet with column pruning and filter pushdown."""
    path = scratch_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores. Larger inputs are unchanged.

    This is only worthwhile when processing a row costs far more than shuffling it.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = len(df.inputFiles()) < n_cores and df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores) if is_small else df


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: an 8-byte slot plus any variable-length payload."""
    if isinstance(kind, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        n_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        zero = F.lit(0).cast("bigint")
        element_type = kind.elementType
        n_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
        )
    elif isinstance(kind, MapType):
        n_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        n_bytes += _estimate_value_bytes(F.map_values(value), ArrayType(kind.valueType))
    else:
        return F.lit(_SLOT_BYTES)
    return F.coalesce(n_bytes, F.lit(0)).cast("bigint") + _SLOT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    row_bytes = _estimate_value_bytes(F.struct("*"), rows.schema) + _HASH_ENTRY_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it if its measured size allows.

    A larger side is shuffled. If the other side has hot keys, use ``skew.join_lookup``.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown from later filters or joins on it.

    Catalyst pushes a filter below a projection by inlining the expression, which would evaluate
    a regex twice per row. It cannot push a filter below the generator that produces its column.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, readable without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, in the caller's job group."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

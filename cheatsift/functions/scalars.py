"""Scalar column expressions for strings, numbers and epoch timestamps."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cheatsift.conventions import LABELS

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
SECONDS_PER_HOUR = 3600

_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters. Plain ``trim`` keeps tabs."""
    return F.trim(text, F.lit(_CONTROL_AND_SPACE_CHARS))


def hash_bucket(keys: list[str], seed: int, n_buckets: int) -> Column:
    """Assign a bucket by the MD5 of ``key|...|seed``, reproducible across clusters and engines."""
    digest = F.md5(
        F.concat_ws("|", *(F.col(key).cast("string") for key in keys), F.lit(str(seed)))
    )
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def is_finite(column: str) -> Column:
    """Check whether a value is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_label(column: str) -> Column:
    """Check whether a value is one of the two class labels."""
    return F.col(column).isin(*LABELS)


def isin_numbers(column: str, numbers: Iterable[int]) -> Column:
    """Check membership like ``isin``, but send the list to the JVM in one call at any length."""
    return F.expr(
        f"{column} IN ({', '.join(f'{number:d}L' for number in numbers) or 'NULL'})"
    )


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Divide two columns, returning ``default`` if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def percentile_position(n: Column, percent: int) -> Column:
    """Return a percentile's 1-based rank among ``n`` values, using exact integer arithmetic."""
    return F.call_function("div", n.cast("bigint") * percent + 99, F.lit(100))


def floor_to(epoch_ms: Column, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))


def to_epoch_day(text: Column) -> Column:
    """Convert a strict ``yyyy-MM-dd`` date to days since the Unix epoch, or null if invalid."""
    return F.unix_date(
        F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text).try_cast("date")
    )


def utc_date(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd`` in UTC, ignoring the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / MS_PER_DAY).cast("int")).cast(
        "string"
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a UTC ``yyyyMMddHHmmss`` run stamp, ignoring the session time zone."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    formatted = (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).cast("string")
    return F.translate(formatted, "- :", "")

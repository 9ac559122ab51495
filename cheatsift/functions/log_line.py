"""Parse log lines such as ``2016-03-07 15:21:38 cell8 PLAYER|[5300040],m1,u102,28:32``.

The expressions read the ``line`` column. Each field is extracted independently and is null when
missing. They are written in SQL because nearly every query builds them, and parsing a single
string avoids hundreds of Py4J calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cheatsift.functions.scalars import strip

# Log format patterns: the op marker (anywhere in a line) and the timestamp after its year.
MARKER_PATTERN = r"(?:PLAYER|LOGIN)\|\[[0-9]{7}"
TIMESTAMP_SUFFIX_PATTERN = r"-\d\d-\d\d \d\d:\d\d:\d\d"

# Skipping to the marker's pipe is twice as fast as trying both keywords at every position.
_CALL_PATTERN = r"(?>[^|]*)(?s:.*?)\|(?<=PLAYER\||LOGIN\|)\[(\d{7}(?:\].*)?)"

_FROM_CLOSED_MARKER_SQL = rf"regexp_extract(line, r'{MARKER_PATTERN}\].*', 0)"
_ARGUMENTS_SQL = (
    f"substring_index(trim(TRAILING ']' FROM {_FROM_CLOSED_MARKER_SQL}), ']', -1)"
)
_ARGUMENT_FIELDS_SQL = (
    f"split(nullif(trim(TRAILING ',' FROM {_ARGUMENTS_SQL}), ''), ',')"
)


def _ascii_substring(column: str, position: int, length: int) -> str:
    """Build SQL for a byte-indexed substring. The text must be ASCII up to the substring's end."""
    return f"string(substr(binary({column}), {position}, {length}))"


_MONTH, _DAY, _HOUR, _MINUTE, _SECOND = (
    f"int({_ascii_substring('line', position, 2)})" for position in (6, 9, 12, 15, 18)
)
_SECONDS_OF_DAY_SQL = f"({_HOUR} * 3600L + {_MINUTE} * 60 + {_SECOND})"


def extract_first_call(year: int | None = None) -> Column:
    """Extract the first marker's op code, plus the rest of the line if ``]`` follows it.

    Returns an empty string if nothing matches. Store the result as the ``call`` column so that
    :func:`op_code` and :func:`quick_field` share one regex search. If ``year`` is given, only lines
    that start with a timestamp in that year match.
    """
    timestamp_pattern = f"{year}{TIMESTAMP_SUFFIX_PATTERN}" if year else ""
    return F.regexp_extract("line", rf"\A{timestamp_pattern}{_CALL_PATTERN}", 1)


def op_code() -> Column:
    """Extract the first marker's seven-digit op code, regardless of what follows it."""
    return F.expr(f"if(octet_length(call) = 0, NULL, {_ascii_substring('call', 1, 7)})")


def has_arguments() -> Column:
    """Check whether any marker has the closing ``]`` that precedes the arguments."""
    return F.expr(rf"line RLIKE r'{MARKER_PATTERN}\]'")


def argument_fields() -> Column:
    """Return the untrimmed comma-separated fields after the last ``]``.

    Trailing brackets and commas do not delimit any fields, so they are removed first.
    """
    return F.expr(_ARGUMENT_FIELDS_SQL)


def quick_field() -> Column:
    """Extract the argument at 0-based ``player_idx`` directly from ``call``; empty if missing."""
    arguments = "if(octet_length(call) > 7, substring_index(call, ']', -1) || ',', '')"
    up_to_field = f"substring_index({arguments}, ',', try_add(player_idx, 1))"
    return F.expr(f"substring_index({up_to_field}, ',', -1)")


def player() -> Column:
    """Return the trimmed argument at ``player_idx``. An empty string is a valid player ID.

    The ``quick_field`` column is the fast path for nearly all lines. Edge cases only matter when it
    is empty or padded, so only those rows fall back to parsing :func:`argument_fields` in full.
    """
    use_fast_path = F.expr(
        "quick_field >= '!' AND substr(binary(quick_field), -1) >= binary('!')"
    )
    fallback = strip(F.expr(f"get({_ARGUMENT_FIELDS_SQL}, player_idx)"))
    return F.when(use_fast_path, F.col("quick_field")).otherwise(fallback)


def has_timestamp(year: int) -> Column:
    """Check for a leading timestamp in ``year``. Validates the format but not the field ranges."""
    return F.expr(rf"line RLIKE r'\A{year}{TIMESTAMP_SUFFIX_PATTERN}'")


def stamp(year: int) -> Column:
    """Extract the line's leading ``yyyy-MM-dd HH:mm:ss`` timestamp as a string."""
    return F.when(has_timestamp(year), F.expr(_ascii_substring("line", 1, 19)))


def timestamp_number() -> Column:
    """Encode the line's timestamp as an ``MMddHHmmss`` integer that preserves its sort order."""
    fields = (_SECOND, _MINUTE, _HOUR, _DAY, _MONTH)
    return F.expr(" + ".join(f"{field} * {100**n}L" for n, field in enumerate(fields)))


def timestamp_from_number(number: Column, year: int) -> Column:
    """Convert a :func:`timestamp_number` value back to a timestamp string."""
    digits = F.lpad(number.cast("string"), 10, "0")
    return F.regexp_replace(digits, "(..)(..)(..)(..)(..)", f"{year}-$1-$2 $3:$4:$5")


def date_text() -> Column:
    """Extract the date string from a timestamped line, even if it is not a valid date."""
    return F.expr(_ascii_substring("line", 1, 10))


def is_date_text(text: Column, year: int) -> Column:
    """Check whether ``text`` has the format ``<year>-MM-dd``. At most 10,000 strings can match."""
    return text.rlike(rf"\A{year}-[0-9]{{2}}-[0-9]{{2}}\z")


def seconds_of_day() -> Column:
    """Return a timestamped line's time as seconds since midnight."""
    return F.expr(_SECONDS_OF_DAY_SQL)


def epoch_millis(year: int) -> Column:
    """Convert the line's timestamp to UTC epoch milliseconds.

    Out-of-range fields roll over: February 30 falls in March, and hour 24 is the next day.
    """
    month_start = f"unix_date(add_months(make_date({year}, 1, 1), {_MONTH} - 1))"
    return F.expr(
        f"(({month_start} + {_DAY} - 1) * 86400L + {_SECONDS_OF_DAY_SQL}) * 1000"
    )

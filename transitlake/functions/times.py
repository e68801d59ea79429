"""Epoch-second arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, lit

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR

# The largest ten-digit epoch value. Larger values mean the feed sent milliseconds.
MAX_EPOCH = 9_999_999_999


def is_epoch(*columns: str) -> Column:
    """Check that all columns hold valid epoch seconds. Feeds encode a missing time as 0."""
    return expr(
        " AND ".join(f"{column} >= 1 AND {column} <= {MAX_EPOCH}" for column in columns)
    )


def _to_utc_timestamp_ntz(epoch_col: str) -> Column:
    return expr(
        f"CASE WHEN {epoch_col} >= 0 AND {epoch_col} <= {MAX_EPOCH} "
        f"THEN TIMESTAMP_NTZ'1970-01-01 00:00:00' + {epoch_col} * INTERVAL '1' SECOND END"
    )


def format_utc_timestamp(epoch_col: str) -> Column:
    """Format epoch seconds as UTC `yyyy-MM-dd HH:mm:ss`, or null if negative or in milliseconds."""
    return _to_utc_timestamp_ntz(epoch_col).cast("string")


def utc_date(epoch_col: str) -> Column:
    """Convert epoch seconds to a UTC date, or null if negative or in milliseconds."""
    return _to_utc_timestamp_ntz(epoch_col).cast("date")


def local_date(epoch_col: str, timezone: str) -> Column:
    """Convert epoch seconds to a date in `timezone`, accounting for daylight saving time."""
    return convert_timezone(
        lit("UTC"), lit(timezone), _to_utc_timestamp_ntz(epoch_col)
    ).cast("date")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour and return it as epoch seconds."""
    return expr(
        f"unix_seconds({timestamp_col}) - pmod(unix_seconds({timestamp_col}), {HOUR})"
    )

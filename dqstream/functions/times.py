"""Timestamp expressions. All use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}"
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_index(instant: Column | str, bucket_size: timedelta) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing ``instant``."""
    elapsed = F.unix_micros(instant)
    step = F.lit(to_micros(bucket_size))
    return F.call_function("div", elapsed - F.pmod(elapsed, step), step)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of ``instant``."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def hour_start(instant: Column | str) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket_index(instant, HOUR) * to_micros(HOUR))


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of ``instant``, from 0 to 23."""
    return F.pmod(time_bucket_index(instant, HOUR), F.lit(24)).cast("int")


def parse_instant(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp with an explicit zone. Return null for anything else."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def iso_text(instant: Column) -> Column:
    """Format ``instant`` as a fixed-width ISO-8601 UTC string that sorts chronologically."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = epoch + F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    return F.to_csv(
        F.struct(timestamp_ntz),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"},
    )

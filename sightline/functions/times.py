"""Functions for ``timestamp_ntz`` values in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture groups: local date and time, offset sign, offset hours, offset minutes.
_ISO_TIME_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|\z))"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)
_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if malformed. A missing offset means UTC."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, _ISO_TIME_PATTERN, group) for group in (1, 2, 3, 4)
    )

    def to_signed_int(digits: Column) -> Column:
        return F.concat(sign, F.lit("0"), digits).cast("int")

    offset = F.make_dt_interval(hours=to_signed_int(hours), mins=to_signed_int(minutes))
    return local_time.try_cast("timestamp_ntz") - offset


def parse_iso_seconds(text: Column) -> Column:
    """Parse a timestamp in exactly the format ``yyyy-MM-ddTHH:mm:ss``, or return null."""
    return F.when(text.rlike(_ISO_SECONDS_PATTERN), text).try_cast("timestamp_ntz")


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with fractional seconds if present."""
    return F.translate(timestamp.cast("string"), " ", "T")


def format_iso_date(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return F.to_date(timestamp).cast("string")


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return F.unix_date(F.to_date(timestamp))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)

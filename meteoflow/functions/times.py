"""Time expressions that do not depend on the session time zone.

Readings carry naive UTC wall-clock times (TIMESTAMP_NTZ). Epoch seconds are
added to the NTZ epoch, and ISO-8601 text with a zone is shifted to UTC by
arithmetic, so no conversion ever goes through the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# date, 'T' or space, HH:MM[:SS], optional fraction, optional Z or +HH[:MM]
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}(?::\d{2})?)(\.\d+)?"
    r"([Zz]|[+-]\d{2}(?::?\d{2})?)?$"
)


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the timestamp range.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_in_range(seconds: Column) -> Column:
    """True for epoch seconds that a timestamp can hold."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds as a UTC TIMESTAMP_NTZ; NULL outside the timestamp range."""
    return F.when(epoch_in_range(seconds), F.timestamp_add("SECOND", seconds, _epoch()))


def iso_to_utc(text: Column) -> Column:
    """ISO-8601 date-time text to a UTC TIMESTAMP_NTZ, truncated to milliseconds.

    Text without a zone is taken as UTC; 'Z' or an offset is converted. Text
    that is not an ISO-8601 date-time gives NULL. A zone is always explicit
    in the cast, so the session time zone never takes part.
    """
    clock_part = F.substring(text, 11, 1 << 30)
    has_zone = (
        (F.instr(clock_part, "+") > 0)
        | (F.instr(clock_part, "-") > 0)
        | (F.upper(F.substring(text, -1, 1)) == "Z")
    )
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    instant = zoned.try_cast("timestamp")
    utc = F.timestamp_add("MILLISECOND", F.unix_millis(instant), _epoch())
    return F.when(text.rlike(ISO_DATETIME), utc)


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds from the epoch to a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def iso_millis_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as 'YYYY-MM-DDTHH:MM:SS.sssZ' without the session zone."""
    text = ts.cast("string")
    seconds = F.substring(text, 1, 19)
    fraction = F.rpad(F.coalesce(F.nullif(F.substring(text, 21, 3), F.lit("")), F.lit("")), 3, "0")
    return F.when(ts.isNotNull(), F.concat(F.regexp_replace(seconds, " ", "T"), F.lit("."), fraction, F.lit("Z")))


def utc_minute_label(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM UTC'; text slicing keeps daylight-saving gaps intact."""
    return F.when(ts.isNotNull(), F.concat(F.substring(ts.cast("string"), 1, 16), F.lit(" UTC")))

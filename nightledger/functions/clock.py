"""Local time helpers based on *wall-clock seconds*: seconds since 1970-01-01 in local time.

Dates and hours are derived arithmetically, so each row needs only one time zone lookup and
nothing depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.config import Rules
from nightledger.functions.columns import as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Epochs above this limit (the year 2096) are in milliseconds or invalid. The limit also bounds
# every per-subject window in the library to about 46,300 days.
MAX_EPOCH = 4e9


def is_valid_epoch(epoch: Column | str) -> Column:
    """Check whether ``epoch`` is a plausible Unix time in seconds; null for null input."""
    return as_column(epoch).between(0.0, MAX_EPOCH)


def valid_epoch_or_null(epoch: Column | str) -> Column:
    """Return ``epoch`` if it is in the valid range, else null."""
    return F.when(is_valid_epoch(epoch), as_column(epoch))


def wall_seconds(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock seconds in ``time_zone``."""
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def wall_time(seconds: Column) -> Column:
    """Convert wall-clock seconds to a ``TIMESTAMP_NTZ``."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def wall_date(seconds: Column, day_start_hour: int = 0) -> Column:
    """Convert wall-clock seconds to a date, using the previous date before ``day_start_hour``."""
    days = F.floor((seconds - day_start_hour * HOUR_SECONDS) / DAY_SECONDS)
    return F.date_from_unix_date(days.cast("int"))


def wall_hour(seconds: Column) -> Column:
    """Extract the hour (0 to 23) from wall-clock seconds."""
    return (F.pmod(seconds, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def local_date(
    timestamp: Column | str, time_zone: str, day_start_hour: int = 0
) -> Column:
    """Return the date of a timestamp in ``time_zone``; see ``wall_date``."""
    return wall_date(wall_seconds(timestamp, time_zone), day_start_hour)


def is_night(hour: Column, rules: Rules) -> Column:
    """Check whether a local hour falls within the configured night hours."""
    return (hour >= rules.night_start_hour) | (hour < rules.night_end_hour)


def parse_offset_time(col_name: str) -> Column:
    """Epoch seconds of a real time written like ``2024-01-01 23:00:00 +0100``, else null.

    The offset may hold a colon and reach 23:59, which is beyond what Spark's formats accept.
    """
    hour_re = r"(?:[01]\d|2[0-3])"
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d {hour_re}:[0-5]\d:[0-5]\d [+-]{hour_re}:?[0-5]\d\z"
    local_seconds = (
        f"unix_seconds(try_cast(substr({col_name}, 1, 19) || 'Z' AS TIMESTAMP))"
    )
    signed_hhmm = f"try_cast(replace(substr({col_name}, 21), ':') AS INT)"
    offset = f"{signed_hhmm} div 100 * {HOUR_SECONDS} + {signed_hhmm} % 100 * 60"
    return F.when(
        F.col(col_name).rlike(pattern), F.expr(f"double({local_seconds} - ({offset}))")
    )

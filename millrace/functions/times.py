"""Time parsing for log and sensor text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log time with an explicit zone offset, e.g. 10/Oct/2023:13:55:36 -0700.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Sensor local time, e.g. 2024-01-01 00:04:48.819 (the fraction is optional).
LOCAL_DATETIME_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_log_time(text: Column | str) -> Column:
    """An instant from log time text with a zone offset; NULL when unreadable."""
    return F.try_to_timestamp(_c(text), F.lit(LOG_TIME_FORMAT))


# English month abbreviations, January to December, as they appear in log times.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
_VISIT_TIME_TEXT = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})$"


def parse_visit_time(text: Column | str) -> Column:
    """A local date-time from ``dd/MMM/yyyy:HH:mm:ss`` (English months); NULL when unreadable.

    Built from its parts, so the result does not depend on the session time zone.
    """
    c = _c(text)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _VISIT_TIME_TEXT, i)

    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(m), F.lit(i))])
    month = F.element_at(months, F.upper(part(2)))
    return F.when(c.rlike(_VISIT_TIME_TEXT), F.try_make_timestamp_ntz(
        part(3).cast("int"), month, part(1).cast("int"), part(4).cast("int"), part(5).cast("int"),
        part(6).cast("decimal(8,6)")))


def parse_local_datetime(text: Column | str) -> Column:
    """A local date-time from ``yyyy-MM-dd HH:mm:ss[.fraction]``; anything else gives NULL."""
    c = _c(text)
    return F.when(c.rlike(r"\A" + LOCAL_DATETIME_TEXT + r"\z"), c.try_cast("timestamp_ntz"))


def local_epoch_micros(local: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a local date-time, computed without a time zone."""
    c = _c(local)
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
            + (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(1_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint"))


def local_as_utc_instant(local: Column | str) -> Column:
    """The instant whose UTC wall clock is the given local date-time (zone-free)."""
    return F.timestamp_micros(local_epoch_micros(local))


def utc_instant_as_local(instant: Column | str) -> Column:
    """The UTC wall clock of an instant, as a local date-time (zone-free)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.unix_micros(_c(instant))
    return epoch + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))

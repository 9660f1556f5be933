"""Wire-format dates: ``dd-MM-yyyy hh:mm:ss`` on a 12-hour clock, no marker.

Parsing is lenient, as the wire format has always been read: each field has
1 to 4 digits, anything after the seconds is ignored, hour 12 means 0 (there
is no AM/PM marker, so afternoon times are lost) and out-of-range fields roll
over, so ``31-02-2024`` is 2 March 2024.  The result is 1 January of the year
plus (month - 1) months plus (day - 1) days plus the time, in UTC.

Everything is integer arithmetic on built-in functions, so it runs inside
whole-stage code generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schema import WIRE_DATE_PATTERN

# day-month-year hour:minute:second, each field 1 to 4 digits.
WIRE_DATE_REGEX = r"^(\d{1,4})-(\d{1,4})-(\d{1,4}) (\d{1,4}):(\d{1,4}):(\d{1,4})"


def _lenient(text: Column) -> Column:
    fields = [F.regexp_extract(text, WIRE_DATE_REGEX, i).cast("int") for i in range(1, 7)]
    day, month, year, hour12, minute, second = fields
    hour = F.when(hour12 == 12, F.lit(0)).otherwise(hour12)
    date = F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )
    seconds = (
        F.unix_date(date).cast("bigint") * 86400
        + hour.cast("bigint") * 3600
        + minute.cast("bigint") * 60
        + second.cast("bigint")
    )
    return F.when(text.rlike(WIRE_DATE_REGEX) & (year >= 1), F.timestamp_seconds(seconds))


def strict_wire_date(text: Column) -> Column:
    """The strict reading: a 19-character text in the wire pattern with
    fields in range (hour 01-12, 12 read as 0); null for anything else."""
    return F.when(F.length(text) == 19, F.try_to_timestamp(text, F.lit(WIRE_DATE_PATTERN)))


def parse_wire_date(text: Column) -> Column:
    """Parse wire date text to a UTC timestamp; null when it does not match.

    Fast path: a 19-character text that Spark's strict parser accepts with
    the wire pattern has two-digit fields in range (hour 01-12, read with 12
    as 0), where the strict and the lenient reading agree.  Everything else
    (hour 00 or above 12, rolled-over dates, unpadded fields, suffixes) takes
    the lenient arithmetic.  The strict parser reads in the session time
    zone, which :func:`orderflow.session.configure_session` pins to UTC.
    """
    return F.coalesce(strict_wire_date(text), _lenient(text))


def format_wire_date(ts: Column) -> Column:
    """Format a timestamp as wire text (UTC session, sub-seconds dropped)."""
    return F.date_format(ts, WIRE_DATE_PATTERN)

"""Time expressions that do not depend on the session time zone.

Order times are instants.  Calendar fields (date, year, month, period) are
taken in UTC by epoch arithmetic, so a job gives the same months whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# The time forms the order extracts have used: plain seconds, with six
# fractional digits, and with a trailing Z.  All three are UTC.
ORDER_TIME_FORMS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "yyyy-MM-dd'T'HH:mm:ssZ",
)
ORDER_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6}|Z)?$"

# Parse pattern after a zone designator has been made explicit.
_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Text form used when the engine itself writes times into JSON.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_seconds(_c(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def period_text(year: Column | str, month: Column | str) -> Column:
    """'YYYY-MM' from integer year and month."""
    return F.format_string("%04d-%02d", _c(year), _c(month))


def whole_seconds(ts: Column | str) -> Column:
    """Truncate an instant to whole seconds (floor, also before 1970)."""
    return F.timestamp_seconds(F.unix_seconds(_c(ts)))


def epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))


def is_order_time_text(text: Column | str) -> Column:
    """True when the text is in one of the three order time forms."""
    t = _c(text)
    return t.rlike(ORDER_TIME_TEXT) & parse_utc_time(t).isNotNull()


def parse_utc_time(text: Column | str) -> Column:
    """Parse extract time text as a UTC instant; NULL when it is not a time.

    Accepts seconds with an optional fraction of up to six digits and an
    optional zone designator.  Text without a designator is UTC.
    """
    t = _c(text)
    has_zone = t.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    explicit = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.try_to_timestamp(explicit, F.lit(_UTC_PATTERN))


def parse_local_time(text: Column | str) -> Column:
    """Parse time text without zone into a timestamp_ntz (no shift)."""
    return _c(text).try_cast("timestamp_ntz")

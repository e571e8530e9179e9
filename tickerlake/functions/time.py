"""Time expressions. Results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone in which the exchange's trading dates and payment dates are read.
MARKET_ZONE = "America/Sao_Paulo"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NO_ZONE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+$"
_ZONE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9:.]+ ?[A-Za-z+-].*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp: the instant the text denotes (a trailing
    ``Z`` means UTC, and so does text without a zone); NULL when the text is
    NULL, has no full date or does not parse."""
    s = _col(c)
    zoned = (
        F.when(s.rlike(_ZONE_TEXT), s)
        .when(s.rlike(_NO_ZONE_TEXT), F.concat(s, F.lit("Z")))
        .when(s.rlike(_DATE_TEXT), F.concat(s, F.lit("T00:00:00Z")))
    )
    return F.try_to_timestamp(zoned)


def parse_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; NULL for anything else, including
    impossible dates such as ``2023-02-30``."""
    s = _col(c)
    return F.when(s.rlike(_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))


def market_time(c: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone`` (a timestamp without zone)."""
    seconds = (F.unix_micros(_col(c).cast("timestamp")).cast("decimal(18,0)") / 1000000).cast("decimal(18,6)")
    utc = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(c: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(market_time(c, zone))


def local_date_text(c: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` as ``YYYY-MM-DD`` text."""
    return F.date_format(market_time(c, zone), "yyyy-MM-dd")

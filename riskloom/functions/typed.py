"""Column expressions that type raw text fields.

Every conversion uses the ``try_`` form of a cast or parse, so one bad value
gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import squish, strip_whitespace
from riskloom.settings import TIMESTAMP_FORMS

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text_value(stripped) -> Column:
    """Integer value of text that is an optional sign and ASCII digits."""
    s = _col(stripped)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("int"))


def decimal_text_value(stripped) -> Column:
    """Value of text that is a plain ASCII decimal number (no NaN, inf or
    type suffixes)."""
    s = _col(stripped)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def coerce_severity(c, low: int = 1, high: int = 5) -> Column:
    """Whole number in [low, high] written with ASCII digits, else null."""
    value = integer_text_value(strip_whitespace(c))
    return F.when(value.between(low, high), value)


def coerce_confidence(c) -> Column:
    """Plain decimal number in [0, 1], else null; -0 becomes 0."""
    value = decimal_text_value(strip_whitespace(c))
    return F.when(value.between(0.0, 1.0), value + F.lit(0.0))


def parse_published_at(c, forms=TIMESTAMP_FORMS) -> Column:
    """UTC instant from the first accepted form matching the whole text."""
    return published_from_squished(squish(c), forms)


def published_from_squished(s, forms=TIMESTAMP_FORMS) -> Column:
    """Parse already squished published_at text.

    The text is read with an explicit +0000 offset, so the result never
    depends on the session time zone.
    """
    s = _col(s)
    with_zone = F.concat(s, F.lit(" +0000"))
    return F.coalesce(
        *[
            F.when(s.rlike(guard), F.try_to_timestamp(with_zone, F.lit(pattern + " Z")))
            for guard, pattern in forms
        ]
    )


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))

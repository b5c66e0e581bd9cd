"""Strict conversions of stored cell text to typed columns.

Stored cells are text.  Exports convert them only when the text is exactly
of the target form; anything else becomes null rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def strict_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain decimal text that fits ``DECIMAL(precision, scale)`` without rounding."""
    unsigned = F.regexp_replace(text, r"^-", "")
    int_digits = F.length(F.regexp_replace(F.split(unsigned, r"\.", 2).getItem(0), r"^0+", ""))
    frac = F.coalesce(F.get(F.split(unsigned, r"\.", 2), 1), F.lit(""))
    frac_digits = F.length(F.regexp_replace(frac, r"0+$", ""))
    fits = text.rlike(_PLAIN_DECIMAL) & (int_digits <= precision - scale) & (frac_digits <= scale)
    return F.when(fits, text.try_cast(f"decimal({precision},{scale})"))


def strict_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def strict_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, whatever the session's time zone."""
    zoned = F.concat(text, F.lit(" UTC"))
    return F.when(text.rlike(_TIMESTAMP), F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss VV")))


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A literal ISO date and time in UTC."""
    return F.to_timestamp(F.lit(f"{text}Z"))

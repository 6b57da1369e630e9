"""Parsing rules for the text columns of the raw drops.

Every feed column lands as text, so each job reads it through the same rules:

* dates are ``dd-MMM-yy`` (month name in any case, two-digit day, year 20yy); drops whose
  extract wrote ISO dates (the November data drop) also accept ``yyyy-MM-dd``; any other
  text, impossible days included, is null;
* amounts are the trimmed text read as a number (exponent allowed), cut toward zero to a
  32-bit integer; anything else, or a value outside the 32-bit range, is null.

All rules are built-in expressions, so they stay inside whole-stage code generation and
behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DROP_DATE_FORMAT = "dd-MMM-yy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_drop_date(text: Column | str, iso_allowed: Column | bool = False) -> Column:
    """Parse a drop's date text to a DATE; unparseable text gives null."""
    text = _col(text)
    parsed = F.try_to_date(text, DROP_DATE_FORMAT)
    if iso_allowed is False:
        return parsed
    iso = F.try_to_date(text, ISO_DATE_FORMAT)
    if iso_allowed is True:
        return F.coalesce(parsed, iso)
    return F.coalesce(parsed, F.when(iso_allowed, iso))


def parse_number(text: Column | str) -> Column:
    """Trimmed decimal text as a DOUBLE (fractions kept); other text is null."""
    body = F.regexp_extract(_col(text), NUMBER_PATTERN, 1)
    return F.when(body != "", body.try_cast("double"))


def parse_amount(text: Column | str) -> Column:
    """Trimmed numeric text cut toward zero to a 32-bit INT; junk or overflow is null."""
    value = parse_number(text)
    in_range = (value > F.lit(INT_MIN - 1.0)) & (value < F.lit(INT_MAX + 1.0))
    return F.when(in_range, value.cast("int"))


def parse_flag(text: Column | str) -> Column:
    """Yes/no flags written as ``Y``/``N`` or ``1``/``0`` (trimmed, any case); else null."""
    v = F.upper(F.trim(_col(text)))
    return F.when(v.isin("Y", "1"), F.lit(True)).when(v.isin("N", "0"), F.lit(False))


def parse_boolean(text: Column | str) -> Column:
    """Booleans written as Y/N, 1/0 or true/false in any case; other text is null."""
    v = F.upper(F.trim(_col(text)))
    return F.when(v.isin("Y", "1", "TRUE"), F.lit(True)).when(
        v.isin("N", "0", "FALSE"), F.lit(False)
    )


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(date), "month")


def month_label(date: Column | str) -> Column:
    """``yyyy_MM`` text naming a month in feature column names."""
    return F.date_format(_col(date), "yyyy_MM")


def log_scale(total: Column | str) -> Column:
    """``log10(total + 1)`` or 0 when the total is -1 or less."""
    total = _col(total)
    return F.when(total > -1, F.log10(total + F.lit(1.0))).otherwise(
        F.lit(0.0)
    )

"""Lenient text-to-type parsing that stays inside the JVM.

The landed files keep every field as text.  These helpers turn that text
into typed columns the way the conform layer needs it: white space around a
value is ignored, anything that does not match the expected shape becomes
NULL instead of failing the job, and values that do not fit the target type
become NULL as well (Spark's ANSI mode would raise on a plain cast).

All helpers are built from ``rlike``, ``btrim`` and ``try_cast`` so they are codegen-friendly and need no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.timeutil import utc_date

# White space removed around values: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Whole numbers: optional sign, digits, optionally '.' and digits (dropped).
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Plain decimals: optional sign, digits, optional '.' and digits; nothing else.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# yyyy-M-d, optionally followed by ' ' or 'T' and H:m:s with an optional fraction.
DATE_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?)?$"
DATE_TIME_UTC_SUFFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?)?Z?$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space around a text value (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else, white space included, is kept."""
    c = _col(c)
    return F.when(c != "", c)


def _parse_whole(c: Column | str, type_name: str) -> Column:
    """Most texts are just a number's digits; only others are trimmed and matched."""
    c = _col(c)
    t, plain = trim_ws(c), c.try_cast(type_name)
    return F.when(plain.cast("string") == c, plain).when(t.rlike(WHOLE_NUMBER), F.substring_index(t, ".", 1).try_cast(type_name))


def parse_long(c: Column | str) -> Column:
    """Key text -> bigint; a fraction is dropped, overflow and junk give NULL."""
    return _parse_whole(c, "bigint")


def parse_int(c: Column | str) -> Column:
    """Count text -> int; a fraction is dropped, overflow and junk give NULL."""
    return _parse_whole(c, "int")


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text -> double.  Commas, currency, NaN and Infinity give NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_timestamp(c: Column | str, allow_utc_suffix: bool = False) -> Column:
    """Date-time text read as UTC -> timestamp.

    Accepts ``yyyy-M-d`` with an optional `` ``/``T`` and ``H:m:s[.fraction]``;
    a date alone means midnight.  With ``allow_utc_suffix`` a trailing ``Z`` is
    accepted too (ISO-8601 UTC, as sent by the web feed).  Impossible dates and
    times (month 13, 30 February, hour 24, second 60) give NULL.  The shape is
    checked with one regular expression; the text is then given an explicit
    UTC zone and converted with Spark's built-in string-to-timestamp cast, so
    the result does not depend on the session time zone.
    """
    t = trim_ws(c)
    pattern = DATE_TIME_UTC_SUFFIX if allow_utc_suffix else DATE_TIME
    body = F.translate(t, "Z", "") if allow_utc_suffix else t
    timed = F.when(F.locate(":", body) == 0, F.concat(body, F.lit(" 0:0:0"))).otherwise(body)
    return F.when(t.rlike(pattern), F.concat(timed, F.lit("Z")).try_cast("timestamp"))


def parse_date_text(c: Column | str) -> Column:
    """Date text -> date: ``yyyy-M-d`` optionally followed by a time, else NULL."""
    return utc_date(parse_timestamp(c))

"""Column expressions: segments, missing values, white space, time zones and month keys.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes, in code-point order: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators U+001C-U+001F, space, next line, no-break space, ogham space
# mark, the spaces U+2000-U+200A, line and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice: Column | str, prefix: str = "C") -> Column:
    """True when the invoice starts with the upper-case cancellation prefix; null invoices are not cancellations.

    Written as ``invoice IS NOT NULL AND startswith`` (never null), a form the Parquet reader can push down.
    """
    v = _col(invoice)
    return v.isNotNull() & v.startswith(prefix)


def is_regular(invoice: Column | str, prefix: str = "C") -> Column:
    """The exact complement of :func:`is_cancelled`: null invoices and lower-case ``c`` invoices are regular."""
    v = _col(invoice)
    return v.isNull() | ~v.startswith(prefix)


def nan_to_null(value: Column | str) -> Column:
    """Turn NaN into null so that a floating column's NaN counts as missing in every metric."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))


def is_missing_number(value: Column | str) -> Column:
    """Null or NaN."""
    v = _col(value)
    return v.isNull() | F.isnan(v)


def strip_whitespace(value: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (the set of :data:`WHITESPACE`)."""
    return F.btrim(_col(value), F.lit(WHITESPACE))


def wall_clock_as_utc(value: Column | str) -> Column:
    """Label a zone-less timestamp as UTC without shifting its wall clock, whatever the session time zone."""
    v = _col(value)
    return F.make_timestamp_ltz(
        F.year(v), F.month(v), F.dayofmonth(v), F.hour(v), F.minute(v), F.date_part(F.lit("SECOND"), v), F.lit("UTC")
    )


def utc_wall_clock(value: Column | str) -> Column:
    """The zone-less UTC wall clock of a timestamp, the inverse of :func:`wall_clock_as_utc`."""
    seconds = (F.unix_micros(_col(value)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def month_key(value: Column | str) -> Column:
    """'YYYY-MM' of a zone-less timestamp's wall clock; null stays null."""
    return F.date_format(_col(value), "yyyy-MM")

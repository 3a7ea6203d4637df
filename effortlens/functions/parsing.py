"""Column expressions that turn exported text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the survey export (compared after trimming).
NULL_TOKENS = ["N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None"]

# Timestamp layouts of the exports, tried in this order; the first match wins.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy HH:mm:ss"]

# Character shapes of the two ISO layouts ('_' is any one character).
ISO_DATE_SHAPE = "____-__-__"
ISO_DATETIME_SHAPE = "____-__-__ __:__:__"

# A plain decimal number, as text, after thousands separators are removed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whitespace removed around exported text: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_missing(c: str | Column) -> Column:
    """Null when the trimmed text is empty or a missing-value token; else the text unchanged."""
    col = _col(c)
    trimmed = strip_space(col)
    return F.when((trimmed == "") | trimmed.isin(NULL_TOKENS), F.lit(None).cast("string")) \
        .otherwise(col)


def parse_timestamp(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Trimmed text parsed with the first matching layout, as a zone-less timestamp.

    Impossible dates such as 2024-02-30 and unreadable text give null.
    """
    trimmed = strip_space(_col(c))
    if list(formats) == TIMESTAMP_FORMATS:
        # Only one of the three layouts can match a given text: a '/' third
        # character means month first; otherwise the text must have exactly
        # the shape of an ISO date or date-time.  ISO text of that shape is
        # read by a cast, which checks digits and calendar validity as the
        # layout parser does but costs a fraction of it; so each value is
        # parsed once, and never with a layout bound to fail.
        parsed = F.when(F.substring(trimmed, 3, 1) == "/",
                        F.try_to_timestamp(trimmed, F.lit(TIMESTAMP_FORMATS[2])).cast("timestamp_ntz")) \
            .when(trimmed.like(ISO_DATE_SHAPE) | trimmed.like(ISO_DATETIME_SHAPE),
                  trimmed.try_cast("timestamp_ntz"))
        return parsed
    parsed = [F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")


def normalize_id(c: str | Column) -> Column:
    """Site id as text: trimmed, a trailing '.0' removed, empty to null."""
    cleaned = F.regexp_replace(strip_space(_col(c).cast("string")), r"\.0$", "")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def parse_double(c: str | Column, strip: str = "") -> Column:
    """Remove the characters in ``strip`` and read a double; other text is null."""
    text = _col(c).cast("string")
    if strip:
        text = F.translate(text, strip, "")
    text = strip_space(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_long(c: str | Column, strip: str = ",") -> Column:
    """Remove the characters in ``strip`` and read a whole number; other text is null."""
    text = _col(c).cast("string")
    if strip:
        text = F.translate(text, strip, "")
    text = strip_space(text)
    as_double = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long")) \
        .otherwise(F.when(as_double == F.floor(as_double), as_double.try_cast("long")))


def parse_money(c: str | Column) -> Column:
    """'$1,234.50' to 1234.5; '--' and other text to null."""
    return parse_double(c, "$,")


def parse_percent(c: str | Column) -> Column:
    """'2.51%' to 0.0251; '< 10%' to 0.10 and '> 90%' to 0.90; other text to null."""
    value = parse_double(c, "<>% ")
    return value / F.lit(100.0)


def parse_month(c: str | Column) -> Column:
    """'Jan-24' to the date 2024-01-01."""
    trimmed = strip_space(_col(c))
    return F.try_to_timestamp(trimmed, F.lit("MMM-yy")).cast("date")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a date or datetime, free of any zone shift."""
    if hasattr(value, "hour"):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")
